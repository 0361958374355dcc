-- uses: file_columns, activity_columns
SELECT id_hoja,
    expected IS NOT NULL AND list_unique(columnas) = len(columnas)
        AND list_has_all(columnas, ['UID_GRUPO', 'ID_ESTUDIANTE']) AS aceptada,
    columnas,
    list_sort([name FOR name IN expected IF NOT list_contains(columnas, name)]) AS ausentes,
    CASE WHEN expected IS NOT NULL THEN list_sort(list_distinct([
        name FOR name IN columnas IF NOT list_contains(expected || [
            'UID_GRUPO', 'ID_ESTUDIANTE', 'NOMBRE', 'GRUPO_PROYECTO',
            'CORTE_1', 'CORTE_2', 'NOTA_FINAL'], name)
    ])) END AS desconocidas
FROM (
    SELECT id_hoja, modalidad,
        coalesce(list(header ORDER BY place) FILTER (header IS NOT NULL), []) AS columnas
    FROM hojas_reenviadas LEFT JOIN file_columns USING (id_hoja)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT modalidad, list(upper(columna)) AS expected FROM activity_columns GROUP BY modalidad
) USING (modalidad)
