-- uses: marks, student_profiles
SELECT clave_unica_estudiante, modalidad,
    count(*) FILTER (asistencia_bool) / count(*) AS tasa_asistencia,
    CASE WHEN tasa_asistencia < 0.4 THEN 'Crítico' WHEN tasa_asistencia < 0.7 THEN 'Moderado'
        ELSE 'Bajo' END AS riesgo
FROM marks JOIN student_profiles USING (clave_unica_estudiante)
GROUP BY clave_unica_estudiante, modalidad
