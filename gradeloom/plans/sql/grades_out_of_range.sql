-- uses: grades_long
SELECT modalidad, uid_grupo, clave_unica_estudiante, actividad, nota_cuantitativa
FROM grades_long
WHERE nota_cuantitativa < 0 OR nota_cuantitativa > 5
