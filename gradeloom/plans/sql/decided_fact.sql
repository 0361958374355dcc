-- uses: detailed_fact, standing_codes
FROM detailed_fact LEFT JOIN standing_codes USING (clave_unica_estudiante, uid_actividad)
