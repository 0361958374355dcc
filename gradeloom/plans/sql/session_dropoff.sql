-- uses: marks, student_profiles, sessions
SELECT materia, modalidad, sesion, count(*) AS marcas,
    count(*) FILTER (asistencia_bool) AS presentes, presentes / marcas AS tasa_asistencia,
    count(DISTINCT clave_unica_estudiante) FILTER (sesion = last_seen) AS ultima_presencia
FROM (
    SELECT *,
        max(sesion) FILTER (asistencia_bool) OVER (PARTITION BY clave_unica_estudiante) AS last_seen
    FROM marks
    JOIN student_profiles USING (clave_unica_estudiante)
    JOIN (
        SELECT uid_sesion, try_cast(trunc(min(sesion)) AS INTEGER)::BIGINT AS sesion
        FROM sessions GROUP BY uid_sesion
    ) USING (uid_sesion)
    WHERE materia IS NOT NULL AND modalidad IS NOT NULL AND sesion IS NOT NULL
)
GROUP BY materia, modalidad, sesion
