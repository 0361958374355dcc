-- uses: file_header_audit, grade_files_ingest
SELECT id_hoja, aceptada, count(DISTINCT clave_unica_estudiante) AS estudiantes,
    count(actividad) AS notas, count(actividad) - count(nota_cuantitativa) AS notas_nulas,
    count(*) FILTER (nota_cuantitativa NOT BETWEEN 0 AND 5) AS fuera_de_rango
FROM file_header_audit LEFT JOIN grade_files_ingest USING (id_hoja)
GROUP BY ALL
