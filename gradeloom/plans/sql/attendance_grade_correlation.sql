-- uses: attendance_vs_grade
SELECT segmento, count(y) AS pares,
    CASE WHEN max(x) > min(x) AND max(y) - min(y) > 1e-12 THEN corr(y, x) END AS r,
    CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS pendiente,
    CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) END AS intercepto
FROM (VALUES ('V'), ('P'), ('GLOBAL')) segments(segmento)
LEFT JOIN attendance_vs_grade pairs(student, modalidad, x, y)
    ON y IS NOT NULL AND segmento IN (modalidad, 'GLOBAL')
GROUP BY segmento
