-- uses: student_attendance, feedback_fact
SELECT clave_unica_estudiante, modalidad, tasa_asistencia, avg(nota_cuantitativa) AS nota_promedio
FROM student_attendance JOIN feedback_fact USING (clave_unica_estudiante)
GROUP BY ALL
