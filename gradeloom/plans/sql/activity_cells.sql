-- uses: sheet_cells, activity_columns
SELECT * RENAME (nota AS nota_cuantitativa)
FROM sheet_cells JOIN activity_columns USING (modalidad, columna)
