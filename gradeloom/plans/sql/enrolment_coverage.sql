-- uses: grades_long
SELECT clave_unica_estudiante, bool_or(source = 'register') AS en_registro,
    bool_or(source = 'sheets') AS en_calificaciones, bool_or(source = 'log') AS en_asistencia,
    count(DISTINCT materia) AS materias, count(DISTINCT modalidad) AS modalidades
FROM (
    SELECT 'sheets' AS source, clave_unica_estudiante, materia, modalidad FROM grades_long
    UNION SELECT 'register', clave_unica, materia, modalidad FROM registro_estudiantes
    UNION SELECT 'log', clave_unica_estudiante, NULL, NULL FROM log_asistencia
)
WHERE clave_unica_estudiante IS NOT NULL
GROUP BY clave_unica_estudiante
HAVING count(DISTINCT source) < 3 OR materias > 1 OR modalidades > 1
