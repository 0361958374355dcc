-- uses: sheet_cells, file_cells, activity_columns, activities, sessions, bands
-- uses: feedback_candidates
WITH mapping AS (
    SELECT modalidad, upper(unnest([columna, replace(columna, '_', ' ')])) AS header, actividad
    FROM activity_columns WHERE columna <> 'coevaluacion'
    UNION
    SELECT 'P', 'NOTA_FINAL', 'SUPLE'
), grades AS (
    FROM (
        SELECT *, upper(columna) AS header, nota AS nota_cuantitativa FROM sheet_cells
        UNION ALL BY NAME
        FROM file_cells
    ) JOIN mapping USING (modalidad, header)
)
SELECT id_hoja, header AS columna, g.actividad, s.uid_sesion, clave_unica_estudiante,
    a.uid_actividad, nota_cuantitativa,
    round_even(nota_cuantitativa * peso * 10000, 0) / 10000 AS impacto_real,
    NULL::VARCHAR AS cod_feedback, cod_feedback_estimado
FROM grades g
LEFT JOIN activities a
    ON a.materia = g.materia AND a.modalidad = g.modalidad AND a.actividad = g.actividad
LEFT JOIN sessions s ON s.uid_grupo = g.uid_grupo AND s.num_sesion = a.num_sesion
LEFT JOIN bands b ON nota_cuantitativa <= up_to AND (above IS NULL OR nota_cuantitativa > above)
LEFT JOIN feedback_candidates c ON c.materia = g.materia AND c.tramo = b.tramo
