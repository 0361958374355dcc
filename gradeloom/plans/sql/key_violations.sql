-- uses: online_sheet, in_person_sheet, sessions, feedback_fact
SELECT restriccion, parts[1] AS valor_1, parts[2] AS valor_2, parts[3] AS valor_3, count(*) AS filas
FROM (
    SELECT 'PK_CALIF_VIRTUAL', [uid_grupo, id_estudiante] FROM online_sheet
    UNION ALL SELECT 'PK_CALIF_PRESENCIAL', [uid_grupo, id_estudiante] FROM in_person_sheet
    UNION ALL SELECT 'PK_REGISTRO_ESTUDIANTES', [clave_unica] FROM registro_estudiantes
    UNION ALL SELECT 'PK_REGISTRO_SESIONES', [uid_sesion] FROM sessions
    UNION ALL SELECT 'UQ_SESION_GRUPO', [uid_grupo, num_sesion] FROM sessions
    UNION ALL SELECT 'PK_ACTIVIDADES', [uid_actividad] FROM actividades
    UNION ALL SELECT 'UQ_ACTIVIDADES_NATURAL', [materia, modalidad, actividad] FROM actividades
    UNION ALL SELECT 'PK_DICCIONARIO_FEEDBACK', [cod_feedback] FROM diccionario_feedback
    UNION ALL SELECT 'PK_LOG_ASISTENCIA', [id::VARCHAR] FROM log_asistencia
    UNION ALL SELECT 'UQ_ASISTENCIA_NATURAL', [uid_sesion, clave_unica_estudiante]
    FROM log_asistencia
    UNION ALL SELECT 'UQ_FEEDBACK_NATURAL', [uid_sesion, clave_unica_estudiante, uid_actividad]
    FROM feedback_fact
) held(restriccion, parts)
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING filas > 1
