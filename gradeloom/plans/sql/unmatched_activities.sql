-- uses: grades_long
SELECT materia, modalidad, actividad, count(*) AS filas
FROM grades_long ANTI JOIN actividades USING (materia, modalidad, actividad)
GROUP BY ALL
