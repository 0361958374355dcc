-- uses: detailed_fact, sheet_cells
SELECT modalidad, uid_grupo, id_original, clave_unica_estudiante, filas, suma_impacto, suma_peso,
    nota AS nota_final,
    round(nota - suma_impacto, 4) AS diferencia,
    abs(diferencia) > 0.01 AS discrepa
FROM sheet_cells
JOIN (
    SELECT fila, count(*) AS filas, round(sum(impacto_real), 4) AS suma_impacto,
        sum(peso) AS suma_peso
    FROM detailed_fact GROUP BY fila
) USING (fila)
WHERE columna = 'nota_final'
