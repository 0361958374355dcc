-- uses: detailed_fact, orphan_session_candidates, marks
SELECT f.uid_grupo, num_sesion, f.clave_unica_estudiante, uid_actividad, nota_cuantitativa,
    uid_sesion_propuesta, m.id IS NOT NULL AS con_marca
FROM detailed_fact f
LEFT JOIN orphan_session_candidates USING (uid_grupo, num_sesion)
LEFT JOIN marks m
    ON m.uid_sesion = uid_sesion_propuesta AND m.clave_unica_estudiante = f.clave_unica_estudiante
WHERE uid_actividad IS NOT NULL AND f.uid_sesion IS NULL
