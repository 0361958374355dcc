-- uses: online_sheet, in_person_sheet
-- Every grade cell of every sheet row with an id. `fila` tells repeated rows apart.
WITH sheets AS (
    SELECT 'V' AS modalidad, * FROM online_sheet
    UNION ALL BY NAME
    SELECT 'P' AS modalidad, * FROM in_person_sheet
), numbered AS (
    SELECT row_number() OVER (ORDER BY sheets) AS fila, * RENAME (id_estudiante AS id_original)
    FROM sheets
    WHERE id_estudiante IS NOT NULL
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (celda FOR columna IN (
        quiz_1, quiz_2, quiz_3, parcial_1, parcial_2, idea, debate, proy_des, pitch,
        autoevaluacion, coevaluacion, aca_final, corte_1, corte_2, nota_final))
)
SELECT fila, modalidad, uid_grupo, id_original, grupo_proyecto, columna, celda,
    regexp_replace(uid_grupo, '_[^_]*$', '') AS materia,
    regexp_replace(
        regexp_replace(id_original, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '\.0$', ''
    ) AS id_estudiante,
    id_estudiante || nullif(regexp_extract(uid_grupo, '_[^_]*$'), '') AS clave_unica_estudiante,
    try_cast(regexp_extract(
        celda, '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+))[\pZ\t-\r\x85]*$', 1) AS DOUBLE) AS nota
FROM cells
