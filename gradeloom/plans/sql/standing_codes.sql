SELECT clave_unica_estudiante, uid_actividad, cod_feedback, decidido_en, id_decision
FROM decisiones_feedback
WHERE clave_unica_estudiante IS NOT NULL AND uid_actividad IS NOT NULL
    AND (cod_feedback IS NULL OR cod_feedback IN (SELECT cod_feedback FROM diccionario_feedback))
QUALIFY cod_feedback IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY clave_unica_estudiante, uid_actividad ORDER BY decidido_en DESC, id_decision DESC)
