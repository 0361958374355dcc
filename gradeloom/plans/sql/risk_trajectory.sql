-- uses: marks, student_profiles
SELECT *, lag(riesgo) OVER (PARTITION BY clave_unica_estudiante ORDER BY numero) AS riesgo_anterior
FROM (
    SELECT clave_unica_estudiante, (row_number() OVER so_far)::INTEGER AS numero,
        modalidad, fecha, uid_sesion,
        count(*) FILTER (asistencia_bool) OVER so_far / numero AS tasa_acumulada,
        CASE WHEN tasa_acumulada < 0.4 THEN 'Crítico' WHEN tasa_acumulada < 0.7 THEN 'Moderado'
            ELSE 'Bajo' END AS riesgo
    FROM marks JOIN student_profiles USING (clave_unica_estudiante)
    WHERE fecha IS NOT NULL
    WINDOW so_far AS (PARTITION BY clave_unica_estudiante ORDER BY fecha, uid_sesion)
)
QUALIFY riesgo IS DISTINCT FROM riesgo_anterior
