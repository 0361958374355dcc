-- uses: marks
WITH spans AS (
    SELECT uid_sesion, min(timestamp_inicio) AS inicio, max(timestamp_fin) AS fin
    FROM registro_sesiones WHERE timestamp_fin > timestamp_inicio GROUP BY ALL
), presence AS (
    SELECT id_estudiante, uid_sesion, bool_or(asistencia_bool) AS presente
    FROM marks JOIN registro_estudiantes ON clave_unica = clave_unica_estudiante GROUP BY ALL
), due AS (
    SELECT DISTINCT id_estudiante, uid_sesion, inicio, fin, presente
    FROM registro_estudiantes
    JOIN registro_sesiones USING (materia, grupo)
    JOIN spans USING (uid_sesion)
    LEFT JOIN presence USING (id_estudiante, uid_sesion)
    WHERE clave_unica IS NOT NULL
)
SELECT id_estudiante, a.uid_sesion AS sesion_a, b.uid_sesion AS sesion_b,
    greatest(a.inicio, b.inicio) AS desde, least(a.fin, b.fin) AS hasta,
    a.presente AS presente_a, b.presente AS presente_b
FROM due a JOIN due b USING (id_estudiante)
WHERE a.uid_sesion < b.uid_sesion AND desde < hasta
