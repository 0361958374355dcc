WITH spellings AS (
    SELECT nombre,
        trim(regexp_replace(lower(strip_accents(nombre)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS folded
    FROM (SELECT nombre FROM log_asistencia UNION SELECT nombre FROM registro_estudiantes)
    WHERE folded <> ''
)
SELECT clave_unica_estudiante, nombre, count(DISTINCT id) AS filas
FROM log_asistencia
JOIN spellings USING (nombre)
JOIN (
    SELECT clave_unica, list(folded) AS known
    FROM registro_estudiantes JOIN spellings USING (nombre) GROUP BY clave_unica
) ON clave_unica = clave_unica_estudiante
WHERE NOT list_contains(known, folded)
GROUP BY ALL
