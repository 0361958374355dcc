-- uses: student_attendance
SELECT *, (sum(total) OVER ())::BIGINT AS gran_total, total / nullif(gran_total, 0) AS proporcion
FROM (
    SELECT riesgo, posicion,
        count(*) FILTER (modalidad = 'V') AS virtuales,
        count(*) FILTER (modalidad = 'P') AS presenciales,
        virtuales + presenciales AS apilado, count(modalidad) AS total
    FROM (VALUES ('Crítico', 1), ('Moderado', 2), ('Bajo', 3)) levels(riesgo, posicion)
    LEFT JOIN student_attendance USING (riesgo)
    GROUP BY riesgo, posicion
)
