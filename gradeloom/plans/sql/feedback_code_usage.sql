-- uses: decided_fact
SELECT code AS cod_feedback,
    coalesce(sum(n) FILTER (list_contains(string_split(codes, '|'), code)), 0)::BIGINT
        AS veces_candidato,
    coalesce(sum(n) FILTER (codes = code), 0)::BIGINT AS veces_unico,
    coalesce(sum(n) FILTER (chosen = code), 0)::BIGINT AS veces_elegido
FROM (SELECT DISTINCT cod_feedback AS code FROM diccionario_feedback WHERE code IS NOT NULL)
LEFT JOIN (
    SELECT cod_feedback_estimado AS codes, cod_feedback AS chosen, count(*) AS n
    FROM decided_fact GROUP BY ALL
) ON true
GROUP BY code
