-- uses: orphan_sessions, sessions
SELECT uid_grupo, num_sesion, count(uid_sesion) AS candidatas,
    first(uid_sesion ORDER BY support DESC, uid_sesion) AS uid_sesion_propuesta,
    coalesce(max(support), 0) AS estudiantes
FROM (SELECT DISTINCT uid_grupo, num_sesion FROM orphan_sessions WHERE num_sesion IS NOT NULL)
LEFT JOIN (
    SELECT l.uid_grupo, num_sesion, uid_sesion, count(DISTINCT clave_unica_estudiante) AS support
    FROM log_asistencia l JOIN sessions USING (uid_sesion)
    GROUP BY ALL
) USING (uid_grupo, num_sesion)
GROUP BY ALL
