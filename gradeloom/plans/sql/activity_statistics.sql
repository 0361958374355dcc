-- uses: grades_long
SELECT materia, modalidad, actividad, count(*) AS celdas, count(nota) AS calificadas,
    avg(nota) AS media, stddev_samp(nota) AS desviacion,
    min(nota) AS minima, median(nota) AS mediana, max(nota) AS maxima
FROM (
    SELECT *, CASE WHEN nota_cuantitativa BETWEEN 0 AND 5 THEN nota_cuantitativa END AS nota
    FROM grades_long
)
WHERE materia IS NOT NULL
GROUP BY ALL
