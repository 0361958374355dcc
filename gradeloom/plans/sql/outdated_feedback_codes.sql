-- uses: grade_versions, standing_codes, bands
FROM (
    SELECT modalidad, uid_grupo, clave_unica_estudiante, actividad, uid_actividad, cod_feedback,
        decidido_en,
        last(nota ORDER BY version) FILTER (guardado_en IS NULL OR guardado_en <= decidido_en)
            AS nota_decidida,
        last(nota ORDER BY version) AS nota_vigente
    FROM (SELECT *, regexp_replace(uid_grupo, '_[^_]*$', '') AS materia FROM grade_versions)
    JOIN actividades USING (materia, modalidad, actividad)
    JOIN standing_codes USING (clave_unica_estudiante, uid_actividad)
    GROUP BY ALL
)
WHERE (SELECT min(posicion) FROM bands WHERE nota_decidida <= up_to)
    IS DISTINCT FROM (SELECT min(posicion) FROM bands WHERE nota_vigente <= up_to)
