-- uses: activities, dictionary, feedback_fact
SELECT 'CK_ESTUDIANTES_MODALIDAD' AS restriccion, clave_unica AS clave, modalidad AS valor_texto,
    NULL::DOUBLE AS valor_numero
FROM registro_estudiantes WHERE modalidad NOT IN ('V', 'P')
UNION ALL SELECT 'CK_ACTIVIDADES_MODALIDAD', uid_actividad, modalidad, NULL
FROM activities WHERE modalidad NOT IN ('V', 'P')
UNION ALL SELECT 'CK_SESIONES_CONTEO', uid_sesion, NULL, asistentes
FROM registro_sesiones WHERE asistentes > inscritos
UNION ALL SELECT 'CK_ACTIVIDADES_PESO', uid_actividad, NULL, peso
FROM activities WHERE peso NOT BETWEEN 0 AND 1
UNION ALL SELECT 'CK_DICCIONARIO_COEFICIENTE', cod_feedback, NULL, coef_impacto
FROM dictionary WHERE coef_impacto NOT BETWEEN 0 AND 1
UNION ALL SELECT 'CK_FEEDBACK_NOTA', clave_unica_estudiante, NULL, nota_cuantitativa
FROM feedback_fact WHERE nota_cuantitativa NOT BETWEEN 0 AND 5
