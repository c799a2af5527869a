-- C9orf72 and SOD1 results restricted to 'Normal' or 'Alterado'.
SELECT id, CASE WHEN resultado_estudio_c9 IN ('Normal', 'Alterado') THEN resultado_estudio_c9 END AS estudio_gen_c9, CASE WHEN resultado_estudio_sod1 IN ('Normal', 'Alterado') THEN resultado_estudio_sod1 END AS estudio_gen_sod1 FROM datos_clinicos
