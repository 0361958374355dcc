-- uses: detailed_fact
SELECT uid_grupo, num_sesion, uid_actividad, count(*) AS filas
FROM detailed_fact
WHERE uid_actividad IS NOT NULL AND uid_sesion IS NULL
GROUP BY ALL
