SELECT uid_sesion, clave_unica_estudiante, id, fecha, nombre, uid_grupo, asistencia_bool,
    origen_dato
FROM log_asistencia
WHERE uid_sesion IS NOT NULL AND clave_unica_estudiante IS NOT NULL AND asistencia_bool IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid_sesion, clave_unica_estudiante ORDER BY id DESC) = 1
