-- uses: grades_long, activities
SELECT materia, modalidad, round(coalesce(sum(peso), 0), 6) AS suma_peso,
    count(*) - count(peso) AS sin_peso, max(n) AS inscripciones
FROM (SELECT materia, modalidad, actividad, count(*) AS n FROM grades_long GROUP BY ALL)
LEFT JOIN activities USING (materia, modalidad, actividad)
GROUP BY ALL
HAVING suma_peso <> 1
