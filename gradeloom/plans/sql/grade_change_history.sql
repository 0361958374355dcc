-- uses: grade_versions
SELECT modalidad, uid_grupo, clave_unica_estudiante, actividad, id_hoja, version = 1 AS es_nueva,
    nota_anterior, nota AS nota_nueva, guardado_en AS vigente_desde,
    lead(guardado_en) OVER (
        PARTITION BY modalidad, uid_grupo, clave_unica_estudiante, actividad ORDER BY version
    ) AS vigente_hasta
FROM (
    SELECT *, lag(nota) OVER (
        PARTITION BY modalidad, uid_grupo, clave_unica_estudiante, actividad ORDER BY version
    ) AS nota_anterior
    FROM grade_versions
)
WHERE id_hoja IS NOT NULL AND (version = 1 OR nota IS DISTINCT FROM nota_anterior)
