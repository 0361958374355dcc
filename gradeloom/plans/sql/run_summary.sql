-- uses: feedback_fact
SELECT count(*) AS total_filas,
    count(*) FILTER (cod_feedback_estimado = 'GEN_OK') AS filas_gen_ok,
    100 * filas_gen_ok / nullif(total_filas, 0) AS pct_gen_ok
FROM feedback_fact
