-- uses: decided_fact
SELECT uid_sesion, clave_unica_estudiante, uid_actividad, nota_cuantitativa, impacto_real,
    cod_feedback, cod_feedback_estimado
FROM decided_fact
