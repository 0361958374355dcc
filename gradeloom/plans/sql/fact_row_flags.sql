-- uses: detailed_fact
SELECT uid_grupo, clave_unica_estudiante, actividad, uid_actividad, uid_sesion, nota_cuantitativa,
    uid_actividad IS NULL AS sin_actividad,
    uid_actividad IS NOT NULL AND uid_sesion IS NULL AS sesion_huerfana,
    clave_unica IS NULL AS estudiante_inexistente,
    nota_cuantitativa IS NULL AS nota_nula,
    coalesce(nota_cuantitativa < 0 OR nota_cuantitativa > 5, false) AS fuera_de_rango,
    copias > 1 AS duplicada,
    NOT (sin_actividad OR sesion_huerfana OR estudiante_inexistente OR nota_nula
        OR fuera_de_rango OR duplicada) AS valida
FROM detailed_fact
LEFT JOIN (SELECT DISTINCT clave_unica FROM registro_estudiantes)
    ON clave_unica = clave_unica_estudiante
