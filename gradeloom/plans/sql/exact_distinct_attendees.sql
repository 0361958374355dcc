-- uses: student_profiles
SELECT materia, date_trunc('month', fecha)::DATE AS mes, count(DISTINCT id_estudiante) AS personas
FROM log_asistencia JOIN student_profiles USING (clave_unica_estudiante)
WHERE asistencia_bool AND fecha IS NOT NULL AND materia IS NOT NULL AND id_estudiante IS NOT NULL
GROUP BY CUBE (materia, mes)
HAVING personas > 0
