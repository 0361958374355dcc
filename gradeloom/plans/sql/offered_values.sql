-- uses: offered_rows, declared_columns
SELECT tabla, columna, fila, copias, required,
    fila::JSON ->> columna AS value,
    CASE
        WHEN value IS NULL THEN false
        WHEN columna = 'sesion'
            THEN try_cast(value::DOUBLE AS INTEGER) IS DISTINCT FROM value::DOUBLE
        WHEN digits IS NULL THEN coalesce(length(value) > max_length, false)
        ELSE coalesce(
            abs(try_cast(if(tabla LIKE 'calificaciones%', regexp_extract(
                value, '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+))[\pZ\t-\r\x85]*$', 1), value
            ) AS DOUBLE))
            >= (repeat('9', digits - decimals) || '.' || repeat('9', decimals) || '5')::DOUBLE,
            true)
    END AS misfit
FROM declared_columns LEFT JOIN offered_rows USING (tabla)
