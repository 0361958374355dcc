-- The activity columns of each sheet, with their codes.
SELECT unnest(modalidades) AS modalidad, columna, actividad
FROM (VALUES
    (['V', 'P'], 'quiz_1', 'QUIZ1'), (['V', 'P'], 'quiz_2', 'QUIZ2'), (['V'], 'quiz_3', 'QUIZ3'),
    (['V', 'P'], 'parcial_1', 'PARCIAL1'), (['V'], 'parcial_2', 'PARCIAL2'),
    (['P'], 'idea', 'IDEA'), (['P'], 'debate', 'DEBATE'),
    (['P'], 'proy_des', 'PROY_DES'), (['P'], 'pitch', 'PITCH'),
    (['V', 'P'], 'autoevaluacion', 'AUTO'), (['V', 'P'], 'coevaluacion', 'COE'),
    (['V'], 'aca_final', 'PROY_FINAL'), (['P'], 'aca_final', 'FINAL')
) codes(modalidades, columna, actividad)
