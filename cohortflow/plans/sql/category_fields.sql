-- Smoking (open) and gene results (closed) after markers and '' become NULL.
SELECT id, CASE WHEN fumador IN ('-', 'NS/NC', '') THEN NULL ELSE fumador END AS fumador, CASE WHEN resultado_estudio_c9 IN ('Normal', 'Alterado') THEN resultado_estudio_c9 END AS resultado_estudio_c9, CASE WHEN resultado_estudio_sod1 IN ('Normal', 'Alterado') THEN resultado_estudio_sod1 END AS resultado_estudio_sod1 FROM datos_clinicos
