-- uses: current_grades
WITH graded AS (
    SELECT clave_unica_estudiante, uid_actividad, max(nota_cuantitativa) AS nota_cuantitativa,
        bool_or(modalidad = 'V') AS online
    FROM (SELECT *, regexp_replace(uid_grupo, '_[^_]*$', '') AS materia FROM current_grades)
    JOIN actividades USING (materia, modalidad, actividad)
    WHERE uid_actividad IS NOT NULL
    GROUP BY ALL
), submitted AS (
    SELECT clave_unica_estudiante, uid_actividad, count(*) AS times, min(fecha) AS primera_entrega
    FROM (SELECT *, unnest(entregas) AS uid_actividad FROM (SELECT DISTINCT * FROM uso_plataforma))
    WHERE clave_unica_estudiante IS NOT NULL AND uid_actividad IS NOT NULL
    GROUP BY ALL
)
SELECT clave_unica_estudiante, uid_actividad, nota_cuantitativa, coalesce(times, 0) AS entregas,
    primera_entrega,
    CASE
        WHEN times > 0 AND online IS NULL THEN 'SIN_FILA'
        WHEN times > 0 AND nota_cuantitativa IS NULL THEN 'SIN_NOTA'
        WHEN times > 0 AND nota_cuantitativa <= 1 THEN 'ENTREGA_ANULADA'
        WHEN times IS NULL AND nota_cuantitativa > 1 AND online THEN 'SIN_ENTREGA'
    END AS hallazgo
FROM graded FULL JOIN submitted USING (clave_unica_estudiante, uid_actividad)
WHERE hallazgo IS NOT NULL
