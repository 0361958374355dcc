-- uses: feedback_fact
SELECT restriccion, valor, count(*) AS filas
FROM (
    SELECT 'FK_ASISTENCIA_SESION', uid_sesion
    FROM log_asistencia ANTI JOIN registro_sesiones USING (uid_sesion)
    UNION ALL SELECT 'FK_ASISTENCIA_ESTUDIANTE', clave_unica_estudiante
    FROM log_asistencia ANTI JOIN registro_estudiantes ON clave_unica = clave_unica_estudiante
    UNION ALL SELECT 'FK_FEEDBACK_SESION', uid_sesion
    FROM feedback_fact ANTI JOIN registro_sesiones USING (uid_sesion)
    UNION ALL SELECT 'FK_FEEDBACK_ESTUDIANTE', clave_unica_estudiante
    FROM feedback_fact ANTI JOIN registro_estudiantes ON clave_unica = clave_unica_estudiante
    UNION ALL SELECT 'FK_FEEDBACK_ACTIVIDAD', uid_actividad
    FROM feedback_fact ANTI JOIN actividades USING (uid_actividad)
    UNION ALL SELECT 'FK_FEEDBACK_COD', cod_feedback
    FROM decisiones_feedback ANTI JOIN diccionario_feedback USING (cod_feedback)
) dangling(restriccion, valor)
WHERE valor IS NOT NULL
GROUP BY ALL
