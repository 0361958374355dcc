-- uses: fact_row_flags, student_attendance
FROM (
    SELECT uid_grupo, count(*) AS filas, 100 * count(*) FILTER (valida) / count(*) AS pct_validas,
        avg(nota_cuantitativa) FILTER (valida) AS nota_promedio
    FROM fact_row_flags GROUP BY uid_grupo
)
JOIN (
    SELECT uid_grupo, count(clave_unica_estudiante) AS estudiantes, count(riesgo) AS con_asistencia,
        count(*) FILTER (riesgo <> 'Bajo') AS en_riesgo, avg(tasa_asistencia) AS tasa_media
    FROM (SELECT DISTINCT uid_grupo, clave_unica_estudiante FROM fact_row_flags)
    LEFT JOIN student_attendance USING (clave_unica_estudiante)
    GROUP BY uid_grupo
) USING (uid_grupo)
