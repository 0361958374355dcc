-- uses: file_fields, file_columns, file_header_audit, missing_tokens
-- Every column of every record with an id in the accepted files, read as a grade.
WITH cells AS (
    FROM file_fields JOIN file_columns USING (id_hoja, place)
    WHERE registro > 0 AND cell NOT IN (FROM missing_tokens)
), records AS (
    SELECT id_hoja, registro, max(cell) FILTER (header = 'UID_GRUPO') AS uid_grupo,
        max(cell) FILTER (header = 'ID_ESTUDIANTE') AS id
    FROM cells GROUP BY ALL
)
SELECT id_hoja, registro, header, modalidad, uid_grupo,
    regexp_replace(uid_grupo, '_[^_]*$', '') AS materia,
    regexp_replace(regexp_replace(id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '\.0$', '')
        || nullif(regexp_extract(uid_grupo, '_[^_]*$'), '') AS clave_unica_estudiante,
    try_cast(regexp_extract(
        cell, '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+))[\pZ\t-\r\x85]*$', 1) AS DOUBLE
    ) AS nota_cuantitativa
FROM records
JOIN hojas_reenviadas USING (id_hoja)
JOIN file_header_audit USING (id_hoja)
JOIN file_columns USING (id_hoja)
LEFT JOIN cells USING (id_hoja, registro, header)
WHERE aceptada AND id IS NOT NULL
