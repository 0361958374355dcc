-- uses: session_ranking_full
SELECT * REPLACE (posicion::INTEGER AS posicion) FROM session_ranking_full WHERE posicion <= 15
