-- uses: sheet_cells
SELECT id_estudiante, uid_grupo, materia, inicio, nota_final,
    (row_number() OVER courses)::INTEGER AS posicion,
    (row_number() OVER attempts)::INTEGER AS intento,
    avg(nota_final) OVER courses AS promedio_acumulado
FROM (
    SELECT id_estudiante, uid_grupo, materia,
        max(nota) FILTER (columna = 'nota_final' AND nota BETWEEN 0 AND 5) AS nota_final
    FROM sheet_cells WHERE id_estudiante <> '' AND uid_grupo IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT uid_grupo, min(timestamp_inicio) AS inicio FROM registro_sesiones GROUP BY uid_grupo
) USING (uid_grupo)
WINDOW courses AS (PARTITION BY id_estudiante ORDER BY inicio NULLS LAST, uid_grupo),
    attempts AS (PARTITION BY id_estudiante, materia ORDER BY inicio NULLS LAST, uid_grupo)
