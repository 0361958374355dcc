-- uses: session_attendance
SELECT 'MAYOR_PARTICIPACION' AS ranking,
    row_number() OVER (ORDER BY tasa_asistencia DESC, uid_sesion) AS posicion,
    uid_sesion, inscritos, tasa_asistencia
FROM session_attendance WHERE inscritos >= 15
UNION ALL
SELECT 'MENOR_PARTICIPACION', row_number() OVER (ORDER BY tasa_asistencia, uid_sesion),
    uid_sesion, inscritos, tasa_asistencia
FROM session_attendance WHERE inscritos >= 15
