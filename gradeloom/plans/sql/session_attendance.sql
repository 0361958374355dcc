-- uses: marks
SELECT uid_sesion, count(*) FILTER (asistencia_bool) AS asistentes, count(*) AS inscritos,
    asistentes / inscritos AS tasa_asistencia
FROM marks
GROUP BY uid_sesion
