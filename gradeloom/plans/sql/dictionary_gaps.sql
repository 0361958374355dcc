-- uses: detailed_fact
SELECT materia, tramo, count(*) AS filas
FROM detailed_fact
WHERE cod_feedback_estimado = 'SIN_CODIGO_DISPONIBLE'
GROUP BY ALL
