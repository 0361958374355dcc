-- uses: grades_long
SELECT clave_unica_estudiante, count(*) AS filas
FROM grades_long ANTI JOIN registro_estudiantes ON clave_unica = clave_unica_estudiante
WHERE clave_unica_estudiante IS NOT NULL
GROUP BY ALL
