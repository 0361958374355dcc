-- uses: detailed_fact
SELECT uid_sesion, clave_unica_estudiante, uid_actividad, nota_cuantitativa, impacto_real,
    NULL::VARCHAR AS cod_feedback, cod_feedback_estimado
FROM detailed_fact
