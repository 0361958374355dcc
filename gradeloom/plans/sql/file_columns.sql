-- uses: file_fields
SELECT id_hoja, place, translate(
    upper(regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), 'ÁÉÍÓÚÑ', 'AEIOUN'
) AS header
FROM file_fields
WHERE registro = 0
