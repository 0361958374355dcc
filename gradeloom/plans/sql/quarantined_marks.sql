SELECT DISTINCT id, l.uid_sesion, clave_unica_estudiante, concat_ws('|',
    CASE WHEN fecha IS NULL OR l.uid_sesion IS NULL OR clave_unica_estudiante IS NULL
        OR l.uid_grupo IS NULL OR asistencia_bool IS NULL THEN 'CAMPO_NULO' END,
    CASE WHEN l.uid_sesion IS NOT NULL AND s.uid_sesion IS NULL THEN 'SESION_INEXISTENTE' END,
    CASE WHEN clave_unica_estudiante IS NOT NULL AND clave_unica IS NULL
        THEN 'ESTUDIANTE_INEXISTENTE' END) AS motivos
FROM log_asistencia l
LEFT JOIN registro_sesiones s ON s.uid_sesion = l.uid_sesion
LEFT JOIN registro_estudiantes ON clave_unica = clave_unica_estudiante
WHERE motivos <> ''
