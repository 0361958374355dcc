-- uses: decided_fact
SELECT materia, tramo, count(*) AS filas, count(cod_feedback) AS decididas,
    filas - decididas AS pendientes,
    count(*) FILTER (list_contains(string_split(cod_feedback_estimado, '|'), cod_feedback))
        AS coincidentes,
    coincidentes / nullif(decididas, 0) AS tasa_acuerdo
FROM decided_fact
WHERE cod_feedback_estimado IS NOT NULL
GROUP BY materia, tramo
