-- uses: activity_cells
SELECT modalidad, uid_grupo, clave_unica_estudiante, actividad, celda
FROM activity_cells
WHERE celda IS NOT NULL AND nota_cuantitativa IS NULL
