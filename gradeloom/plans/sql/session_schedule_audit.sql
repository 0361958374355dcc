-- uses: marks
WITH reversed AS (
    SELECT uid_sesion, timestamp_inicio, timestamp_fin
    FROM registro_sesiones WHERE uid_sesion IS NOT NULL AND timestamp_fin < timestamp_inicio
    QUALIFY row_number() OVER (PARTITION BY uid_sesion ORDER BY timestamp_inicio, timestamp_fin) = 1
), others AS (
    SELECT uid_sesion, min(COLUMNS('timestamp_'))
    FROM registro_sesiones ANTI JOIN reversed USING (uid_sesion)
    WHERE uid_sesion IS NOT NULL GROUP BY uid_sesion
)
SELECT *, uid_sesion IN (SELECT uid_sesion FROM reversed) AS fin_antes_de_inicio,
    coalesce(fecha_marcas <> timestamp_inicio::DATE, false) AS fecha_distinta
FROM (FROM reversed UNION ALL FROM others)
LEFT JOIN (
    SELECT uid_sesion, fecha AS fecha_marcas
    FROM marks WHERE fecha IS NOT NULL
    GROUP BY uid_sesion, fecha
    QUALIFY row_number() OVER (PARTITION BY uid_sesion ORDER BY count(*) DESC, fecha) = 1
) USING (uid_sesion)
WHERE fin_antes_de_inicio OR fecha_distinta
