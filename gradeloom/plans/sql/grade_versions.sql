-- uses: grades_long, grade_files_ingest
SELECT modalidad, uid_grupo, clave_unica_estudiante, actividad, guardado_en, id_hoja,
    max(nota_cuantitativa) AS nota,
    row_number() OVER (
        PARTITION BY modalidad, uid_grupo, clave_unica_estudiante, actividad
        ORDER BY guardado_en NULLS FIRST, id_hoja) AS version
FROM (
    FROM grades_long
    UNION ALL BY NAME
    SELECT g.*, guardado_en FROM grade_files_ingest g JOIN hojas_reenviadas USING (id_hoja)
)
WHERE clave_unica_estudiante IS NOT NULL
GROUP BY modalidad, uid_grupo, clave_unica_estudiante, actividad, guardado_en, id_hoja
