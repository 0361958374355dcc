WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT DISTINCT id_estudiante,
            lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address
        FROM registro_estudiantes
        WHERE id_estudiante IS NOT NULL AND address <> ''
    )
    QUALIFY count(*) OVER (PARTITION BY address) <= 5
), links(one, other) AS (
    SELECT a.id_estudiante, b.id_estudiante FROM uses a JOIN uses b USING (address)
), reach(id_estudiante, reached) AS (
    SELECT id_estudiante, id_estudiante FROM registro_estudiantes WHERE id_estudiante IS NOT NULL
    UNION
    SELECT id_estudiante, other FROM reach JOIN links ON one = reached
)
SELECT id_estudiante, min(reached) AS id_persona, count(DISTINCT reached) AS identificadores
FROM reach
GROUP BY id_estudiante
