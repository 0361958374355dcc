SELECT clave_unica AS clave_unica_estudiante,
    min(COLUMNS(['modalidad', 'materia', 'grupo', 'id_estudiante', 'nombre']))
FROM registro_estudiantes
GROUP BY clave_unica
