-- uses: dictionary, bands
SELECT materia, tramo,
    coalesce(nullif(concat_ws('|',
        string_agg(cod_feedback, '|' ORDER BY orden)
            FILTER (coef_impacto BETWEEN lowest AND highest),
        general_codes), ''), 'SIN_CODIGO_DISPONIBLE') AS cod_feedback_estimado
FROM dictionary, bands
WHERE materia IS NOT NULL
GROUP BY materia, tramo, general_codes
