-- Respiratory visits with markers and '' cleared except in free-text and audit columns.
SELECT id AS "id", CASE WHEN pid IN ('-', 'NS/NC', '') THEN NULL ELSE pid END AS "pid", CASE WHEN fecha_visita_fun_res IN ('-', 'NS/NC', '') THEN NULL ELSE fecha_visita_fun_res END AS "fecha_visita", CASE WHEN patologia_respiratoria_previa IN ('-', 'NS/NC', '') THEN NULL ELSE patologia_respiratoria_previa END AS "patologia_respiratoria_previa", CASE WHEN tipo_patologia_respiratoria_epoc IN ('-', 'NS/NC', '') THEN NULL ELSE tipo_patologia_respiratoria_epoc END AS "tipo_patologia_respiratoria_epoc", CASE WHEN tipo_patologia_respiratoria_asma IN ('-', 'NS/NC', '') THEN NULL ELSE tipo_patologia_respiratoria_asma END AS "tipo_patologia_respiratoria_asma", CASE WHEN tipo_patologia_respiratoria_patologia_instersticial IN ('-', 'NS/NC', '') THEN NULL ELSE tipo_patologia_respiratoria_patologia_instersticial END AS "tipo_patologia_respiratoria_intersticial", CASE WHEN sintomas_sintomas_de_hipoventilacion_nocturna IN ('-', 'NS/NC', '') THEN NULL ELSE sintomas_sintomas_de_hipoventilacion_nocturna END AS "sintomas_hipoventilacion_nocturna", CASE WHEN sintomas_disnea_de_esfuerzo IN ('-', 'NS/NC', '') THEN NULL ELSE sintomas_disnea_de_esfuerzo END AS "sintomas_disnea_de_esfuerzo", CASE WHEN sintomas_ortopnea IN ('-', 'NS/NC', '') THEN NULL ELSE sintomas_ortopnea END AS "sintomas_ortopnea", CASE WHEN pcf IN ('-', 'NS/NC', '') THEN NULL ELSE pcf END AS "pcf", CASE WHEN pim IN ('-', 'NS/NC', '') THEN NULL ELSE pim END AS "pim", CASE WHEN pem IN ('-', 'NS/NC', '') THEN NULL ELSE pem END AS "pem", CASE WHEN sao2_media IN ('-', 'NS/NC', '') THEN NULL ELSE sao2_media END AS "sao2_media", CASE WHEN odi3 IN ('-', 'NS/NC', '') THEN NULL ELSE odi3 END AS "odi3", CASE WHEN ct90 IN ('-', 'NS/NC', '') THEN NULL ELSE ct90 END AS "ct90", CASE WHEN polisomnografia IN ('-', 'NS/NC', '') THEN NULL ELSE polisomnografia END AS "polisomnografia", CASE WHEN fecha_realizacion_polisomnografia IN ('-', 'NS/NC', '') THEN NULL ELSE fecha_realizacion_polisomnografia END AS "fecha_realizacion_polisomnografia", CASE WHEN sas_apneas_no_claramanete_obstructivas IN ('-', 'NS/NC', '') THEN NULL ELSE sas_apneas_no_claramanete_obstructivas END AS "sas_apneas_no_claramente_obstructivas", CASE WHEN cpap IN ('-', 'NS/NC', '') THEN NULL ELSE cpap END AS "cpap", cumplimiento_cpap AS "cumplimiento_cpap", CASE WHEN vmni_indicacion IN ('-', 'NS/NC', '') THEN NULL ELSE vmni_indicacion END AS "indicacion_vmni", CASE WHEN portador_vmni IN ('-', 'NS/NC', '') THEN NULL ELSE portador_vmni END AS "portador_vmni", CASE WHEN retirada_vmni IN ('-', 'NS/NC', '') THEN NULL ELSE retirada_vmni END AS "retirada_vmni", CASE WHEN complicacion_vmni IN ('-', 'NS/NC', '') THEN NULL ELSE complicacion_vmni END AS "complicacion_vmni", complicacion_vmni_cual AS "complicacion_vmni_cual", created_datetime AS "created_datetime", updated_datetime AS "updated_datetime" FROM fun_res
