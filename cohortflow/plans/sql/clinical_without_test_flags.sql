-- Diagnostic records without the gene-test flag range and the audit timestamps.
SELECT id, pid, fecha_visita_datos_clinicos, fecha_diagnostico_ELA, fumador, otros_antecedentes_de_interes, historia_familiar, historia_familiar_cual, historia_familiar_alzheimer, historia_familiar_alzheimer_quien, historia_familiar_parkinson, historia_familiar_parkinson_quien, historia_familiar_motoneurona, historia_familiar_motoneurona_quien, deterioro_cognitivo, estudio_cognitivo, estudio_cognitivo_otros, resultado_estudio_c9, resultado_estudio_sod1, estudio_genetico_otro, fenotipo_al_diagnostico, fenotipo_al_exitus, fenotipo_al_exitus_otro, distribucion_al_inicio, riluzol, fecha_inicio_riluzol FROM datos_clinicos
