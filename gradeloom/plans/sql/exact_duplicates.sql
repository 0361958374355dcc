-- uses: grades_long
SELECT * EXCLUDE (materia), count(*) AS copias FROM grades_long GROUP BY ALL HAVING copias > 1
