-- uses: grade_audit_trail
SELECT uid_grupo, clave_unica_estudiante, max(suma_impacto) AS nota_calculada,
    rank() OVER (PARTITION BY uid_grupo ORDER BY max(suma_impacto) DESC) AS puesto,
    count(*) OVER (PARTITION BY uid_grupo) AS estudiantes
FROM grade_audit_trail
WHERE clave_unica_estudiante IS NOT NULL AND suma_impacto IS NOT NULL
GROUP BY uid_grupo, clave_unica_estudiante
