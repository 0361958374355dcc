-- uses: marks, student_profiles
WITH weeks AS (
    SELECT materia, modalidad, date_trunc('week', fecha)::DATE AS semana,
        count(*) AS marcas, count(*) FILTER (asistencia_bool) AS presentes
    FROM marks JOIN student_profiles USING (clave_unica_estudiante)
    WHERE materia IS NOT NULL AND modalidad IS NOT NULL AND fecha IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.presentes / w.marcas AS tasa_asistencia,
    max(e.presentes / e.marcas) FILTER (e.semana = w.semana - 7) AS tasa_anterior,
    sum(e.presentes) / sum(e.marcas) AS tasa_4_semanas
FROM weeks w JOIN weeks e USING (materia, modalidad)
WHERE e.semana BETWEEN w.semana - 21 AND w.semana
GROUP BY w.materia, w.modalidad, w.semana, w.marcas, w.presentes
