-- uses: online_sheet, in_person_sheet, sessions, activities, dictionary, feedback_fact
-- The distinct rows offered to each warehouse table, as JSON, with their keys and value checks.
SELECT tabla, fila::VARCHAR AS fila, key_1, key_2, passes, count(*) AS copias
FROM (
    SELECT 'calificaciones_virtual', to_json(t), [uid_grupo, id_estudiante], NULL, true
    FROM online_sheet t
    UNION ALL SELECT 'calificaciones_presencial', to_json(t), [uid_grupo, id_estudiante], NULL, true
    FROM in_person_sheet t
    UNION ALL
    SELECT 'registro_estudiantes', to_json(t), [clave_unica], NULL, modalidad IN ('V', 'P')
    FROM registro_estudiantes t
    UNION ALL SELECT 'registro_sesiones', to_json(t), [uid_sesion], NULL, asistentes <= inscritos
    FROM sessions t
    UNION ALL SELECT 'actividades', to_json(t), [uid_actividad], [materia, modalidad, actividad],
        modalidad IN ('V', 'P') AND peso BETWEEN 0 AND 1
    FROM activities t
    UNION ALL
    SELECT 'diccionario_feedback', to_json(t), [cod_feedback], NULL, coef_impacto BETWEEN 0 AND 1
    FROM (SELECT * EXCLUDE (orden) FROM dictionary) t
    UNION ALL SELECT 'log_asistencia', to_json(t), [uid_sesion, clave_unica_estudiante], NULL, true
    FROM log_asistencia t
    UNION ALL SELECT 'log_transaccional_feedback', to_json(t),
        [uid_sesion, clave_unica_estudiante, uid_actividad], NULL, nota_cuantitativa BETWEEN 0 AND 5
    FROM (
        -- Adding zero turns -0.0 into 0.0, which JSON would spell differently.
        SELECT 0 AS id,
            * REPLACE (nota_cuantitativa + 0 AS nota_cuantitativa, impacto_real + 0 AS impacto_real)
        FROM feedback_fact
    ) t
) offered(tabla, fila, key_1, key_2, passes)
GROUP BY ALL
