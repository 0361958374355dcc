-- uses: offered_values
SELECT tabla, columna, sum(copias)::BIGINT AS filas FROM offered_values WHERE misfit GROUP BY ALL
