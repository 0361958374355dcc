-- NaN is recognised by its text: Parquet statistics omit it, and DuckDB then skips isnan.
SELECT * REPLACE (if(peso::VARCHAR LIKE '%nan', NULL, peso) AS peso) FROM actividades
