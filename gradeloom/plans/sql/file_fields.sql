-- Every field of every re-sent file. Record 0 is the header.
WITH records AS (
    SELECT id_hoja, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS registro
    FROM (
        SELECT id_hoja, regexp_extract_all(
            regexp_replace(contenido, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM hojas_reenviadas)
), fields AS (
    SELECT id_hoja, registro, unnest(parts) AS field, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1) AS parts FROM records)
)
SELECT id_hoja, registro::INTEGER AS registro, place,
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS cell
FROM fields
