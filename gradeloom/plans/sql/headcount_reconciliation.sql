-- uses: session_attendance
SELECT uid_sesion, r.asistentes AS asistentes_registro, r.inscritos AS inscritos_registro,
    l.asistentes AS asistentes_log, l.inscritos AS inscritos_log,
    CASE WHEN r.uid_sesion IS NULL THEN 'SIN_REGISTRO'
        WHEN l.uid_sesion IS NULL THEN 'SIN_MARCAS'
        WHEN r.asistentes IS NULL OR r.inscritos IS NULL THEN 'SIN_CONTEO'
        WHEN r.asistentes = l.asistentes AND r.inscritos = l.inscritos THEN 'COINCIDE'
        ELSE 'DIFIERE' END AS estado
FROM (
    SELECT uid_sesion, min(asistentes)::BIGINT AS asistentes, min(inscritos)::BIGINT AS inscritos
    FROM registro_sesiones WHERE uid_sesion IS NOT NULL GROUP BY uid_sesion
) r
FULL JOIN session_attendance l USING (uid_sesion)
