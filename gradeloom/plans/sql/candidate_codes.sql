-- uses: feedback_fact
SELECT uid_sesion, clave_unica_estudiante, uid_actividad, posicion, codigo, concepto, tipo_error
FROM (
    SELECT *, unnest(codes) AS codigo, generate_subscripts(codes, 1)::INTEGER AS posicion
    FROM (SELECT *, string_split(cod_feedback_estimado, '|') AS codes FROM feedback_fact)
    WHERE cod_feedback_estimado <> 'SIN_CODIGO_DISPONIBLE'
)
LEFT JOIN (
    FROM diccionario_feedback QUALIFY orden = min(orden) OVER (PARTITION BY cod_feedback)
) d ON d.cod_feedback = codigo
