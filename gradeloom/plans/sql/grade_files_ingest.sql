-- uses: file_cells, activity_columns
SELECT id_hoja, registro, actividad, modalidad, uid_grupo, materia, clave_unica_estudiante,
    nota_cuantitativa
FROM file_cells JOIN activity_columns USING (modalidad)
WHERE upper(columna) = header
