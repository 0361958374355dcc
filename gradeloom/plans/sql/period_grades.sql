-- uses: grades_long, activities, sheet_cells
SELECT modalidad, uid_grupo, clave_unica_estudiante, corte, peso,
    points / nullif(peso, 0) AS nota_corte,
    sum(points) OVER (PARTITION BY modalidad, uid_grupo, clave_unica_estudiante ORDER BY corte)
        AS puntos_acumulados,
    nota_reportada
FROM (
    SELECT modalidad, uid_grupo, clave_unica_estudiante, corte,
        sum(peso) AS peso, sum(coalesce(nota_cuantitativa, 0) * peso) AS points
    FROM grades_long JOIN activities USING (materia, modalidad, actividad)
    WHERE clave_unica_estudiante IS NOT NULL AND corte IS NOT NULL AND peso IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT modalidad, uid_grupo, clave_unica_estudiante, 'C' || right(columna, 1) AS corte,
        max(nota) AS nota_reportada
    FROM sheet_cells WHERE columna IN ('corte_1', 'corte_2')
    GROUP BY ALL
) USING (modalidad, uid_grupo, clave_unica_estudiante, corte)
