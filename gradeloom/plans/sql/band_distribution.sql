-- uses: grades_long, bands
SELECT materia, modalidad, tramo, posicion,
    count(*) FILTER (nota_cuantitativa <= up_to AND (above IS NULL OR nota_cuantitativa > above))
        AS notas,
    notas / count(*) AS proporcion
FROM grades_long, bands
WHERE materia IS NOT NULL AND nota_cuantitativa <= 5
GROUP BY materia, modalidad, tramo, posicion
