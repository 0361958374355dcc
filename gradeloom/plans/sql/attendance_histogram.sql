-- uses: student_attendance
SELECT bins.*, count(a.modalidad) AS estudiantes
FROM (
    SELECT modalidad, i::INTEGER AS intervalo,
        i * 0.05::DOUBLE AS desde, (i + 1) * 0.05::DOUBLE AS hasta
    FROM (VALUES ('V'), ('P')) modalities(modalidad), range(20) numbers(i)
) bins
LEFT JOIN student_attendance a ON a.modalidad = bins.modalidad
    AND tasa_asistencia >= desde AND (tasa_asistencia < hasta OR intervalo = 19)
GROUP BY ALL
