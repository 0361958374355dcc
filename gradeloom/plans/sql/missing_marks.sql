-- uses: marks
SELECT *, uid_sesion NOT IN (SELECT uid_sesion FROM marks) AS sin_lista
FROM (
    SELECT uid_sesion, clave_unica AS clave_unica_estudiante
    FROM registro_estudiantes JOIN registro_sesiones USING (materia, grupo)
    WHERE uid_sesion IS NOT NULL AND clave_unica IS NOT NULL
    EXCEPT
    SELECT uid_sesion, clave_unica_estudiante FROM marks
)
