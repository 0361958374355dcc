-- uses: marks
SELECT f.origen_dato, count(*) AS marcas, count(*) FILTER (m.id <> f.id) AS reemplazadas,
    count(*) FILTER (m.asistencia_bool > f.asistencia_bool) AS a_presente,
    count(*) FILTER (m.asistencia_bool < f.asistencia_bool) AS a_ausente,
    (a_presente + a_ausente) / marcas AS tasa_correccion
FROM marks m JOIN (
    FROM log_asistencia WHERE asistencia_bool IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid_sesion, clave_unica_estudiante ORDER BY id) = 1
) f USING (uid_sesion, clave_unica_estudiante)
GROUP BY f.origen_dato
