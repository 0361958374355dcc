-- uses: attendance_vs_grade, student_attendance, bands
SELECT a.modalidad, riesgo, tramo, count(*) AS estudiantes,
    count(*) / sum(count(*)) OVER (PARTITION BY a.modalidad, riesgo) AS proporcion
FROM (SELECT *, round(nota_promedio, 6) AS nota FROM attendance_vs_grade)
JOIN student_attendance a USING (clave_unica_estudiante)
LEFT JOIN bands ON nota <= up_to AND (above IS NULL OR nota > above)
GROUP BY a.modalidad, riesgo, tramo
