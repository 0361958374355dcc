-- uses: current_grades, grades_long, grade_files_ingest, activities, sessions, bands
-- uses: feedback_candidates, standing_codes
WITH grades AS (
    SELECT *, regexp_replace(uid_grupo, '_[^_]*$', '') AS materia FROM current_grades
    UNION ALL BY NAME
    FROM grades_long WHERE clave_unica_estudiante IS NULL
    UNION ALL BY NAME
    FROM grade_files_ingest WHERE clave_unica_estudiante IS NULL
)
SELECT s.uid_sesion, g.clave_unica_estudiante, a.uid_actividad, nota_cuantitativa,
    round_even(nota_cuantitativa * peso * 10000, 0) / 10000 AS impacto_real,
    cod_feedback, cod_feedback_estimado, id_hoja
FROM grades g
LEFT JOIN activities a
    ON a.materia = g.materia AND a.modalidad = g.modalidad AND a.actividad = g.actividad
LEFT JOIN sessions s ON s.uid_grupo = g.uid_grupo AND s.num_sesion = a.num_sesion
LEFT JOIN bands b ON nota_cuantitativa <= up_to AND (above IS NULL OR nota_cuantitativa > above)
LEFT JOIN feedback_candidates c ON c.materia = g.materia AND c.tramo = b.tramo
LEFT JOIN standing_codes d
    ON d.clave_unica_estudiante = g.clave_unica_estudiante AND d.uid_actividad = a.uid_actividad
