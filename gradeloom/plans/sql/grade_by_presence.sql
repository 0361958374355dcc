-- uses: feedback_fact, marks
SELECT uid_actividad,
    CASE WHEN asistencia_bool THEN 'PRESENTE' WHEN NOT asistencia_bool THEN 'AUSENTE'
        ELSE 'SIN_MARCA' END AS presencia,
    count(*) AS notas, avg(nota_cuantitativa) AS nota_promedio
FROM feedback_fact LEFT JOIN marks USING (uid_sesion, clave_unica_estudiante)
WHERE uid_actividad IS NOT NULL AND nota_cuantitativa BETWEEN 0 AND 5
GROUP BY ALL
