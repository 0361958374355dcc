-- uses: current_feedback_fact
SELECT clave_unica_estudiante, uid_actividad, cod_feedback,
    max(nota_cuantitativa) AS nota_cuantitativa, concepto, mensaje
FROM current_feedback_fact JOIN (
    FROM diccionario_feedback QUALIFY orden = min(orden) OVER (PARTITION BY cod_feedback)
) USING (cod_feedback)
GROUP BY ALL
