-- uses: offered_rows, offered_values, declared_columns
WITH screened AS (
    SELECT *, passes IS NOT false AND NOT faulty AS valid
    FROM offered_rows JOIN (
        SELECT tabla, fila, bool_or(misfit OR (required AND value IS NULL)) AS faulty
        FROM offered_values GROUP BY ALL
    ) USING (tabla, fila)
), keyed AS (
    SELECT tabla, fila::JSON AS fila, key_1, copias, valid, valid AND if(tabla = 'log_asistencia',
        1 = row_number() OVER (
            PARTITION BY tabla, valid, key_1 ORDER BY (fila::JSON ->> 'id')::BIGINT DESC),
        1 = count(*) OVER (PARTITION BY tabla, valid, key_1)
            AND (key_2 IS NULL OR 1 = count(*) OVER (PARTITION BY tabla, valid, key_2))) AS kept
    FROM screened
), parents AS (
    SELECT tabla || ':' || key_1[1] FROM keyed WHERE kept
), judged AS (
    SELECT *, tabla LIKE 'log%' AND coalesce(
        'registro_sesiones:' || (fila ->> 'uid_sesion') NOT IN (FROM parents)
        OR 'registro_estudiantes:' || (fila ->> 'clave_unica_estudiante') NOT IN (FROM parents)
        OR 'actividades:' || (fila ->> 'uid_actividad') NOT IN (FROM parents), false) AS orphaned
    FROM keyed
)
SELECT tabla, coalesce(sum(copias), 0)::BIGINT AS leidas,
    coalesce(sum(copias - 1), 0)::BIGINT AS repetidas,
    count(*) FILTER (NOT valid) AS invalidas,
    count(*) FILTER (valid AND NOT kept) AS en_conflicto,
    count(*) FILTER (kept AND orphaned) AS huerfanas,
    count(*) FILTER (kept AND NOT orphaned) AS cargadas
FROM (SELECT DISTINCT tabla FROM declared_columns) LEFT JOIN judged USING (tabla)
GROUP BY tabla
