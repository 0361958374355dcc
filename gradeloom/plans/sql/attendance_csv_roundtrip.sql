SELECT id, fecha,
    nullif(uid_sesion, '') AS uid_sesion,
    nullif(clave_unica_estudiante, '') AS clave_unica_estudiante,
    nullif(nombre, '') AS nombre,
    nullif(uid_grupo, '') AS uid_grupo,
    asistencia_bool,
    nullif(origen_dato, '') AS origen_dato
FROM log_asistencia
