-- uses: absence_streaks
SELECT clave_unica_estudiante, ausencias, desde, hasta FROM absence_streaks WHERE abierta
