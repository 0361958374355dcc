-- NaN is recognised by its text: Parquet statistics omit it, and DuckDB then skips isnan.
SELECT * REPLACE (if(coef_impacto::VARCHAR LIKE '%nan', NULL, coef_impacto) AS coef_impacto)
FROM diccionario_feedback
