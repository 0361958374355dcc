-- uses: miscoded_groups
WITH RECURSIVE links(one, other) AS (
    SELECT uid_grupo, uid_grupo_registrado FROM miscoded_groups
    UNION
    SELECT uid_grupo_registrado, uid_grupo FROM miscoded_groups
), reach(uid_grupo, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT uid_grupo, other FROM reach JOIN links ON one = reached
)
SELECT uid_grupo, min(reached) AS representante, count(DISTINCT reached) AS grupos
FROM reach
GROUP BY uid_grupo
