-- uses: activity_cells, activities, sessions, bands, feedback_candidates
SELECT g.*, a.uid_actividad, a.peso, a.num_sesion, s.uid_sesion, b.tramo, c.cod_feedback_estimado,
    round_even(nota_cuantitativa * peso * 10000, 0) / 10000 AS impacto_real
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY modalidad, uid_grupo, id_estudiante, actividad, nota_cuantitativa) AS copias
    FROM activity_cells
) g
LEFT JOIN activities a
    ON a.materia = g.materia AND a.modalidad = g.modalidad AND a.actividad = g.actividad
LEFT JOIN sessions s ON s.uid_grupo = g.uid_grupo AND s.num_sesion = a.num_sesion
LEFT JOIN bands b ON nota_cuantitativa <= up_to AND (above IS NULL OR nota_cuantitativa > above)
LEFT JOIN feedback_candidates c ON c.materia = g.materia AND c.tramo = b.tramo
