SELECT l.uid_grupo, s.uid_grupo AS uid_grupo_registrado,
    count(DISTINCT uid_sesion) AS sesiones, count(DISTINCT clave_unica_estudiante) AS estudiantes
FROM log_asistencia l JOIN registro_sesiones s USING (uid_sesion)
WHERE l.uid_grupo <> s.uid_grupo
GROUP BY ALL
