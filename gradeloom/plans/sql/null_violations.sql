-- uses: offered_values
SELECT tabla, columna, coalesce(sum(copias), 0)::BIGINT AS filas,
    coalesce(sum(copias) FILTER (value IS NULL), 0)::BIGINT AS nulos
FROM offered_values
WHERE required
GROUP BY ALL
