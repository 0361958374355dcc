-- uses: attendance_grade_correlation
SELECT segmento AS modalidad, i::INTEGER AS punto, i / 99 AS tasa_asistencia,
    pendiente * tasa_asistencia + intercepto AS nota_ajustada
FROM attendance_grade_correlation, range(100) points(i)
WHERE segmento <> 'GLOBAL' AND pendiente IS NOT NULL
