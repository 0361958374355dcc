-- The grade bands, with the coefficients and the general codes that belong to each.
FROM (VALUES
    (1, 'NULO_PLAG', NULL::DOUBLE, 1.0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 'GEN_NULO|GEN_PLAG'),
    (2, 'DEFICIENTE', 1.0, 2.0, 0.2, 0.2, NULL),
    (3, 'INSUFICIENTE', 2.0, 3.0, 0.4, 0.5, NULL),
    (4, 'ACEPTABLE', 3.0, 4.0, 0.6, 0.7, NULL),
    (5, 'SOBRESALIENTE', 4.0, 4.5, 0.8, 0.8, 'GEN_TARD'),
    (6, 'EXCELENTE', 4.5, 5.0, NULL, NULL, 'GEN_OK')
) band(posicion, tramo, above, up_to, lowest, highest, general_codes)
