-- uses: grade_versions
SELECT modalidad, uid_grupo, clave_unica_estudiante, actividad, nota AS nota_cuantitativa, id_hoja
FROM grade_versions
QUALIFY version = max(version) OVER (
    PARTITION BY modalidad, uid_grupo, clave_unica_estudiante, actividad)
