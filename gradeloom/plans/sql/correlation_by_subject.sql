-- uses: attendance_vs_grade, student_profiles
SELECT materia, pairs.modalidad, count(*) AS pares, avg(x) AS tasa_media, avg(y) AS nota_media,
    CASE WHEN max(x) > min(x) AND max(y) - min(y) > 1e-12 THEN corr(y, x) END AS r,
    CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS pendiente
FROM attendance_vs_grade pairs(student, modalidad, x, y)
JOIN student_profiles ON clave_unica_estudiante = student
WHERE y IS NOT NULL
GROUP BY materia, pairs.modalidad
