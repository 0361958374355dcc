-- uses: student_attendance, student_profiles
SELECT (3 - grouping(a.modalidad) - grouping(materia) - grouping(grupo))::INTEGER AS nivel,
    a.modalidad, materia, grupo, count(*) AS estudiantes,
    count(*) FILTER (riesgo = 'Crítico') AS critico,
    count(*) FILTER (riesgo = 'Moderado') AS moderado,
    count(*) FILTER (riesgo = 'Bajo') AS bajo,
    avg(tasa_asistencia) AS tasa_media
FROM student_attendance a JOIN student_profiles USING (clave_unica_estudiante)
GROUP BY ROLLUP (a.modalidad, materia, grupo)
HAVING count(*) > 0
