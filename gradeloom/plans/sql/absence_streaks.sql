-- uses: marks
SELECT clave_unica_estudiante, arg_min(uid_sesion, place) AS sesion_inicial,
    min(fecha) AS desde, max(fecha) AS hasta, count(*) AS ausencias,
    max(place) = max(total) AS abierta
FROM (
    SELECT *, count(*) OVER (PARTITION BY clave_unica_estudiante) AS total,
        row_number() OVER (PARTITION BY clave_unica_estudiante ORDER BY fecha, uid_sesion) AS place,
        row_number() OVER (
            PARTITION BY clave_unica_estudiante, asistencia_bool ORDER BY fecha, uid_sesion
        ) AS place_among_equals
    FROM marks WHERE fecha IS NOT NULL
)
WHERE NOT asistencia_bool
GROUP BY clave_unica_estudiante, place - place_among_equals
HAVING ausencias >= 3
