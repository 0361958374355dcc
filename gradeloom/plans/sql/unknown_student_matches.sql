-- uses: grades_long, unknown_students
-- DuckDB's edit distance counts bytes, so the single edit is looked for by character here.
SELECT uid_grupo, a AS id_estudiante, clave_unica AS clave_sugerida,
    min((a <> b)::INTEGER) AS distancia
FROM (
    SELECT DISTINCT uid_grupo, id_estudiante AS a
    FROM grades_long SEMI JOIN unknown_students USING (clave_unica_estudiante)
)
JOIN (
    SELECT materia || '_' || grupo AS uid_grupo, id_estudiante AS b, clave_unica
    FROM registro_estudiantes
) USING (uid_grupo)
WHERE clave_unica IS NOT NULL AND list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 2:] = b[i + 1:] OR a[i + 1:] = b[i + 2:])
    FOR i IN range(length(a) + 1)])
GROUP BY ALL
