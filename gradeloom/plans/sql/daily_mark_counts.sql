SELECT fecha, origen_dato, count(*) AS registros,
    count(*) FILTER (asistencia_bool) AS presentes,
    count(*) FILTER (NOT asistencia_bool) AS ausentes,
    count(*) FILTER (asistencia_bool IS NULL) AS sin_valor
FROM (SELECT DISTINCT * FROM log_asistencia)
WHERE fecha IS NOT NULL
GROUP BY ALL
