-- uses: feedback_fact, student_profiles
SELECT uid_sesion, clave_unica_estudiante, uid_actividad, nota_cuantitativa, impacto_real,
    a.materia, a.modalidad, hito, corte, nombre, uid_grupo, timestamp_inicio
FROM feedback_fact
LEFT JOIN (
    SELECT uid_actividad, min(COLUMNS(['materia', 'modalidad', 'hito', 'corte']))
    FROM actividades GROUP BY uid_actividad
) a USING (uid_actividad)
LEFT JOIN student_profiles USING (clave_unica_estudiante)
LEFT JOIN (
    SELECT uid_sesion, min(COLUMNS(['uid_grupo', 'timestamp_inicio']))
    FROM registro_sesiones GROUP BY uid_sesion
) USING (uid_sesion)
