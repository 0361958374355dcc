-- uses: sheet_cells
SELECT modalidad, uid_grupo, grupo_proyecto, count(*) AS integrantes, count(best) AS calificados,
    min(best) AS minima, avg(best) AS media, max(best) AS maxima,
    count(DISTINCT best) > 1 AS desigual
FROM (
    SELECT modalidad, uid_grupo, grupo_proyecto, clave_unica_estudiante,
        max(nota) FILTER (columna = 'aca_final' AND nota BETWEEN 0 AND 5) AS best
    FROM sheet_cells WHERE clave_unica_estudiante IS NOT NULL AND grupo_proyecto IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
