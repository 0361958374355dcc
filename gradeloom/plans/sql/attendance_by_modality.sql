-- uses: student_attendance
SELECT modalidad, count(tasa_asistencia) AS estudiantes, avg(tasa_asistencia) AS tasa_media
FROM (VALUES ('V'), ('P')) modalities(modalidad) LEFT JOIN student_attendance USING (modalidad)
GROUP BY modalidad
