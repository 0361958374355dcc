-- The columns with a declared rule: whether they are required, and their length or digits.
SELECT unnest(tablas) AS tabla, columna, required, max_length, digits, decimals
FROM (
    SELECT *, unnest(string_split(columnas, ' ')) AS columna
    FROM (VALUES
        (['calificaciones_virtual', 'calificaciones_presencial'],
            'uid_grupo id_estudiante', true, 20, NULL, NULL),
        (['calificaciones_virtual', 'calificaciones_presencial', 'log_asistencia'],
            'nombre', false, 150, NULL, NULL),
        (['calificaciones_virtual', 'calificaciones_presencial', 'registro_estudiantes'],
            'grupo_proyecto', false, 30, NULL, NULL),
        (['calificaciones_virtual', 'calificaciones_presencial'],
            'quiz_1 quiz_2 parcial_1 corte_1 corte_2 autoevaluacion coevaluacion aca_final '
            || 'nota_final', false, NULL, 3, 2),
        (['calificaciones_virtual'], 'parcial_2 quiz_3', false, NULL, 3, 2),
        (['calificaciones_presencial'], 'idea debate proy_des pitch', false, NULL, 3, 2),
        (['registro_estudiantes'], 'clave_unica', true, 30, NULL, NULL),
        (['registro_estudiantes'], 'id_estudiante materia', true, 20, NULL, NULL),
        (['registro_estudiantes'], 'nombre', true, 150, NULL, NULL),
        (['registro_estudiantes'], 'email', false, 150, NULL, NULL),
        (['registro_estudiantes', 'actividades'], 'modalidad', true, 1, NULL, NULL),
        (['registro_estudiantes', 'registro_sesiones'], 'grupo', true, 10, NULL, NULL),
        (['registro_sesiones'], 'uid_sesion', true, 30, NULL, NULL),
        (['registro_sesiones'], 'materia uid_grupo', true, 20, NULL, NULL),
        (['registro_sesiones'], 'sesion', true, NULL, NULL, NULL),
        (['registro_sesiones'], 'latencia_min', false, NULL, 6, 2),
        (['registro_sesiones'], 'ice_indice', false, NULL, 6, 4),
        (['actividades'], 'uid_actividad actividad', true, 30, NULL, NULL),
        (['actividades'], 'materia', true, 20, NULL, NULL),
        (['actividades'], 'hito corte num_sesion', true, 5, NULL, NULL),
        (['actividades'], 'peso', true, NULL, 4, 3),
        (['diccionario_feedback'], 'cod_feedback tipo_error materia', true, 20, NULL, NULL),
        (['diccionario_feedback'], 'concepto', true, 50, NULL, NULL),
        (['diccionario_feedback'], 'coef_impacto', true, NULL, 3, 2),
        (['diccionario_feedback'], 'mensaje', true, NULL, NULL, NULL),
        (['log_asistencia'], 'id fecha asistencia_bool', true, NULL, NULL, NULL),
        (['log_asistencia', 'log_transaccional_feedback'],
            'uid_sesion clave_unica_estudiante', true, 30, NULL, NULL),
        (['log_asistencia'], 'uid_grupo', true, 20, NULL, NULL),
        (['log_asistencia'], 'origen_dato', false, 30, NULL, NULL),
        (['log_transaccional_feedback'], 'id', true, NULL, NULL, NULL),
        (['log_transaccional_feedback'], 'uid_actividad', true, 30, NULL, NULL),
        (['log_transaccional_feedback'], 'nota_cuantitativa', true, NULL, 3, 2),
        (['log_transaccional_feedback'], 'impacto_real', true, NULL, 6, 4),
        (['log_transaccional_feedback'], 'cod_feedback', false, 20, NULL, NULL),
        (['log_transaccional_feedback'], 'cod_feedback_estimado', false, 150, NULL, NULL)
    ) rules(tablas, columnas, required, max_length, digits, decimals)
)
