-- uses: marks, student_profiles
SELECT modalidad, origen_dato, count(*) AS marcas, count(*) FILTER (asistencia_bool) AS presentes,
    count(DISTINCT clave_unica_estudiante) AS estudiantes, count(DISTINCT uid_sesion) AS sesiones,
    presentes / marcas AS tasa_asistencia
FROM marks LEFT JOIN student_profiles USING (clave_unica_estudiante)
GROUP BY modalidad, origen_dato
