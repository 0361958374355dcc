-- uses: fact_row_flags, feedback_fact, unmatched_activities, orphan_sessions
-- uses: unknown_students, grades_out_of_range, exact_duplicates
SELECT count(*) AS total_filas,
    count(*) FILTER (valida) AS filas_validas,
    100 * filas_validas / nullif(total_filas, 0) AS pct_validas,
    (SELECT count(*) FROM feedback_fact WHERE cod_feedback_estimado = 'SIN_CODIGO_DISPONIBLE')
        AS filas_sin_codigo,
    (SELECT count(*) FROM unmatched_activities) AS actividades_sin_correspondencia,
    (SELECT count(*) FROM orphan_sessions) AS sesiones_huerfanas,
    (SELECT count(*) FROM unknown_students) AS estudiantes_inexistentes,
    (SELECT count(*) FROM grades_out_of_range) AS notas_fuera_de_rango,
    (SELECT count(*) FROM exact_duplicates) AS duplicados_exactos
FROM fact_row_flags
