-- NaN is recognised by its text: Parquet statistics omit it, and DuckDB then skips isnan.
SELECT * REPLACE (
        if(sesion::VARCHAR LIKE '%nan', NULL, sesion) AS sesion,
        if(latencia_min::VARCHAR LIKE '%nan', NULL, latencia_min) AS latencia_min,
        if(ice_indice::VARCHAR LIKE '%nan', NULL, ice_indice) AS ice_indice),
    try_cast(trunc(sesion) AS INTEGER)::VARCHAR AS num_sesion
FROM registro_sesiones
