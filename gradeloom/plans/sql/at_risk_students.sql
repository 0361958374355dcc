-- uses: student_attendance
FROM student_attendance WHERE riesgo <> 'Bajo'
