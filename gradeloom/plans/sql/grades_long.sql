-- uses: activity_cells
SELECT modalidad, uid_grupo, materia, id_estudiante, clave_unica_estudiante, actividad,
    nota_cuantitativa
FROM activity_cells
