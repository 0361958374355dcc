-- uses: attendance_by_modality, risk_by_modality
-- uses: attendance_grade_correlation, session_ranking_top15
SELECT 'distribucion_riesgo' AS grafico, 'n_' || modalidad AS elemento,
    if(modalidad = 'V', 'Virtual', 'Presencial') || ' (n=' || estudiantes || ')' AS etiqueta
FROM attendance_by_modality
UNION ALL
SELECT 'distribucion_riesgo', 'media_' || modalidad, printf('%.1f%%', 100 * tasa_media)
FROM attendance_by_modality
UNION ALL
SELECT 'riesgo_categorias', riesgo, total || chr(10) || printf('%.1f%%', 100 * proporcion)
FROM risk_by_modality
UNION ALL
SELECT 'correlacion_rendimiento', segmento, if(segmento = 'GLOBAL',
    printf('Correlación global de Pearson: r = %.3f', r), printf('r=%.2f', r))
FROM attendance_grade_correlation
UNION ALL
SELECT 'top_sesiones', ranking || ':' || uid_sesion, printf('%.0f%%', 100 * tasa_asistencia)
FROM session_ranking_top15
