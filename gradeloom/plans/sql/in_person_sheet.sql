-- uses: missing_tokens
SELECT CASE WHEN NOT list_contains(tokens, COLUMNS(s.*)) THEN COLUMNS(s.*) END
FROM calificaciones_presencial s, (SELECT list(token) AS tokens FROM missing_tokens)
