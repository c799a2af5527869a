-- Corrected, typed respiratory visits with below-threshold flags; free-text columns keep every text.
WITH
p_fun_res_pid AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'pid'
  ) WHERE rn = 1
),
p_fun_res_fecha_visita AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'fecha_visita'
  ) WHERE rn = 1
),
p_fun_res_patologia_respiratoria_previa AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'patologia_respiratoria_previa'
  ) WHERE rn = 1
),
p_fun_res_tipo_patologia_respiratoria_epoc AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'tipo_patologia_respiratoria_epoc'
  ) WHERE rn = 1
),
p_fun_res_tipo_patologia_respiratoria_asma AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'tipo_patologia_respiratoria_asma'
  ) WHERE rn = 1
),
p_fun_res_tipo_patologia_respiratoria_intersticial AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'tipo_patologia_respiratoria_intersticial'
  ) WHERE rn = 1
),
p_fun_res_sintomas_hipoventilacion_nocturna AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'sintomas_hipoventilacion_nocturna'
  ) WHERE rn = 1
),
p_fun_res_sintomas_disnea_de_esfuerzo AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'sintomas_disnea_de_esfuerzo'
  ) WHERE rn = 1
),
p_fun_res_sintomas_ortopnea AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'sintomas_ortopnea'
  ) WHERE rn = 1
),
p_fun_res_pcf AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'pcf'
  ) WHERE rn = 1
),
p_fun_res_pim AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'pim'
  ) WHERE rn = 1
),
p_fun_res_pem AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'pem'
  ) WHERE rn = 1
),
p_fun_res_sao2_media AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'sao2_media'
  ) WHERE rn = 1
),
p_fun_res_odi3 AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'odi3'
  ) WHERE rn = 1
),
p_fun_res_ct90 AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'ct90'
  ) WHERE rn = 1
),
p_fun_res_polisomnografia AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'polisomnografia'
  ) WHERE rn = 1
),
p_fun_res_fecha_realizacion_polisomnografia AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'fecha_realizacion_polisomnografia'
  ) WHERE rn = 1
),
p_fun_res_sas_apneas_no_claramente_obstructivas AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'sas_apneas_no_claramente_obstructivas'
  ) WHERE rn = 1
),
p_fun_res_cpap AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'cpap'
  ) WHERE rn = 1
),
p_fun_res_cumplimiento_cpap AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'cumplimiento_cpap'
  ) WHERE rn = 1
),
p_fun_res_indicacion_vmni AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'indicacion_vmni'
  ) WHERE rn = 1
),
p_fun_res_portador_vmni AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'portador_vmni'
  ) WHERE rn = 1
),
p_fun_res_retirada_vmni AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'retirada_vmni'
  ) WHERE rn = 1
),
p_fun_res_complicacion_vmni AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'complicacion_vmni'
  ) WHERE rn = 1
),
p_fun_res_complicacion_vmni_cual AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'complicacion_vmni_cual'
  ) WHERE rn = 1
),
respiratory AS (
  SELECT CASE WHEN CASE WHEN p_fun_res_pid.row_id IS NOT NULL THEN p_fun_res_pid.value ELSE r.pid END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pid.row_id IS NOT NULL THEN p_fun_res_pid.value ELSE r.pid END END AS pid, CASE WHEN regexp_matches(CASE WHEN CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_visita, CASE CASE WHEN CASE WHEN p_fun_res_patologia_respiratoria_previa.row_id IS NOT NULL THEN p_fun_res_patologia_respiratoria_previa.value ELSE r.patologia_respiratoria_previa END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_patologia_respiratoria_previa.row_id IS NOT NULL THEN p_fun_res_patologia_respiratoria_previa.value ELSE r.patologia_respiratoria_previa END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS patologia_respiratoria_previa, CASE CASE WHEN CASE WHEN p_fun_res_tipo_patologia_respiratoria_epoc.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_epoc.value ELSE r.tipo_patologia_respiratoria_epoc END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_tipo_patologia_respiratoria_epoc.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_epoc.value ELSE r.tipo_patologia_respiratoria_epoc END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS tipo_patologia_respiratoria_epoc, CASE CASE WHEN CASE WHEN p_fun_res_tipo_patologia_respiratoria_asma.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_asma.value ELSE r.tipo_patologia_respiratoria_asma END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_tipo_patologia_respiratoria_asma.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_asma.value ELSE r.tipo_patologia_respiratoria_asma END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS tipo_patologia_respiratoria_asma, CASE CASE WHEN CASE WHEN p_fun_res_tipo_patologia_respiratoria_intersticial.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_intersticial.value ELSE r.tipo_patologia_respiratoria_patologia_instersticial END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_tipo_patologia_respiratoria_intersticial.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_intersticial.value ELSE r.tipo_patologia_respiratoria_patologia_instersticial END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS tipo_patologia_respiratoria_intersticial, CASE CASE WHEN CASE WHEN p_fun_res_sintomas_hipoventilacion_nocturna.row_id IS NOT NULL THEN p_fun_res_sintomas_hipoventilacion_nocturna.value ELSE r.sintomas_sintomas_de_hipoventilacion_nocturna END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_sintomas_hipoventilacion_nocturna.row_id IS NOT NULL THEN p_fun_res_sintomas_hipoventilacion_nocturna.value ELSE r.sintomas_sintomas_de_hipoventilacion_nocturna END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS sintomas_hipoventilacion_nocturna, CASE CASE WHEN CASE WHEN p_fun_res_sintomas_disnea_de_esfuerzo.row_id IS NOT NULL THEN p_fun_res_sintomas_disnea_de_esfuerzo.value ELSE r.sintomas_disnea_de_esfuerzo END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_sintomas_disnea_de_esfuerzo.row_id IS NOT NULL THEN p_fun_res_sintomas_disnea_de_esfuerzo.value ELSE r.sintomas_disnea_de_esfuerzo END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS sintomas_disnea_de_esfuerzo, CASE CASE WHEN CASE WHEN p_fun_res_sintomas_ortopnea.row_id IS NOT NULL THEN p_fun_res_sintomas_ortopnea.value ELSE r.sintomas_ortopnea END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_sintomas_ortopnea.row_id IS NOT NULL THEN p_fun_res_sintomas_ortopnea.value ELSE r.sintomas_ortopnea END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS sintomas_ortopnea, CASE WHEN CASE WHEN p_fun_res_pcf.row_id IS NOT NULL THEN p_fun_res_pcf.value ELSE r.pcf END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pcf.row_id IS NOT NULL THEN p_fun_res_pcf.value ELSE r.pcf END END AS pcf, CASE WHEN CASE WHEN p_fun_res_pim.row_id IS NOT NULL THEN p_fun_res_pim.value ELSE r.pim END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pim.row_id IS NOT NULL THEN p_fun_res_pim.value ELSE r.pim END END AS pim, CASE WHEN CASE WHEN p_fun_res_pem.row_id IS NOT NULL THEN p_fun_res_pem.value ELSE r.pem END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pem.row_id IS NOT NULL THEN p_fun_res_pem.value ELSE r.pem END END AS pem, CASE WHEN CASE WHEN p_fun_res_sao2_media.row_id IS NOT NULL THEN p_fun_res_sao2_media.value ELSE r.sao2_media END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_sao2_media.row_id IS NOT NULL THEN p_fun_res_sao2_media.value ELSE r.sao2_media END END AS sao2_media, CASE WHEN CASE WHEN p_fun_res_odi3.row_id IS NOT NULL THEN p_fun_res_odi3.value ELSE r.odi3 END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_odi3.row_id IS NOT NULL THEN p_fun_res_odi3.value ELSE r.odi3 END END AS odi3, CASE WHEN CASE WHEN p_fun_res_ct90.row_id IS NOT NULL THEN p_fun_res_ct90.value ELSE r.ct90 END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_ct90.row_id IS NOT NULL THEN p_fun_res_ct90.value ELSE r.ct90 END END AS ct90, CASE CASE WHEN CASE WHEN p_fun_res_polisomnografia.row_id IS NOT NULL THEN p_fun_res_polisomnografia.value ELSE r.polisomnografia END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_polisomnografia.row_id IS NOT NULL THEN p_fun_res_polisomnografia.value ELSE r.polisomnografia END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS polisomnografia, CASE WHEN regexp_matches(CASE WHEN CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_realizacion_polisomnografia, CASE WHEN CASE WHEN p_fun_res_sas_apneas_no_claramente_obstructivas.row_id IS NOT NULL THEN p_fun_res_sas_apneas_no_claramente_obstructivas.value ELSE r.sas_apneas_no_claramanete_obstructivas END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_sas_apneas_no_claramente_obstructivas.row_id IS NOT NULL THEN p_fun_res_sas_apneas_no_claramente_obstructivas.value ELSE r.sas_apneas_no_claramanete_obstructivas END END AS sas_apneas_no_claramente_obstructivas, CASE CASE WHEN CASE WHEN p_fun_res_cpap.row_id IS NOT NULL THEN p_fun_res_cpap.value ELSE r.cpap END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_cpap.row_id IS NOT NULL THEN p_fun_res_cpap.value ELSE r.cpap END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS cpap, CASE WHEN p_fun_res_cumplimiento_cpap.row_id IS NOT NULL THEN p_fun_res_cumplimiento_cpap.value ELSE r.cumplimiento_cpap END AS cumplimiento_cpap, CASE CASE WHEN CASE WHEN p_fun_res_indicacion_vmni.row_id IS NOT NULL THEN p_fun_res_indicacion_vmni.value ELSE r.vmni_indicacion END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_indicacion_vmni.row_id IS NOT NULL THEN p_fun_res_indicacion_vmni.value ELSE r.vmni_indicacion END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS indicacion_vmni, CASE CASE WHEN CASE WHEN p_fun_res_portador_vmni.row_id IS NOT NULL THEN p_fun_res_portador_vmni.value ELSE r.portador_vmni END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_portador_vmni.row_id IS NOT NULL THEN p_fun_res_portador_vmni.value ELSE r.portador_vmni END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS portador_vmni, CASE CASE WHEN CASE WHEN p_fun_res_retirada_vmni.row_id IS NOT NULL THEN p_fun_res_retirada_vmni.value ELSE r.retirada_vmni END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_retirada_vmni.row_id IS NOT NULL THEN p_fun_res_retirada_vmni.value ELSE r.retirada_vmni END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS retirada_vmni, CASE CASE WHEN CASE WHEN p_fun_res_complicacion_vmni.row_id IS NOT NULL THEN p_fun_res_complicacion_vmni.value ELSE r.complicacion_vmni END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_complicacion_vmni.row_id IS NOT NULL THEN p_fun_res_complicacion_vmni.value ELSE r.complicacion_vmni END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS complicacion_vmni, CASE WHEN p_fun_res_complicacion_vmni_cual.row_id IS NOT NULL THEN p_fun_res_complicacion_vmni_cual.value ELSE r.complicacion_vmni_cual END AS complicacion_vmni_cual
  FROM fun_res r
  LEFT JOIN p_fun_res_pid ON p_fun_res_pid.row_id = r.id LEFT JOIN p_fun_res_fecha_visita ON p_fun_res_fecha_visita.row_id = r.id LEFT JOIN p_fun_res_patologia_respiratoria_previa ON p_fun_res_patologia_respiratoria_previa.row_id = r.id LEFT JOIN p_fun_res_tipo_patologia_respiratoria_epoc ON p_fun_res_tipo_patologia_respiratoria_epoc.row_id = r.id LEFT JOIN p_fun_res_tipo_patologia_respiratoria_asma ON p_fun_res_tipo_patologia_respiratoria_asma.row_id = r.id LEFT JOIN p_fun_res_tipo_patologia_respiratoria_intersticial ON p_fun_res_tipo_patologia_respiratoria_intersticial.row_id = r.id LEFT JOIN p_fun_res_sintomas_hipoventilacion_nocturna ON p_fun_res_sintomas_hipoventilacion_nocturna.row_id = r.id LEFT JOIN p_fun_res_sintomas_disnea_de_esfuerzo ON p_fun_res_sintomas_disnea_de_esfuerzo.row_id = r.id LEFT JOIN p_fun_res_sintomas_ortopnea ON p_fun_res_sintomas_ortopnea.row_id = r.id LEFT JOIN p_fun_res_pcf ON p_fun_res_pcf.row_id = r.id LEFT JOIN p_fun_res_pim ON p_fun_res_pim.row_id = r.id LEFT JOIN p_fun_res_pem ON p_fun_res_pem.row_id = r.id LEFT JOIN p_fun_res_sao2_media ON p_fun_res_sao2_media.row_id = r.id LEFT JOIN p_fun_res_odi3 ON p_fun_res_odi3.row_id = r.id LEFT JOIN p_fun_res_ct90 ON p_fun_res_ct90.row_id = r.id LEFT JOIN p_fun_res_polisomnografia ON p_fun_res_polisomnografia.row_id = r.id LEFT JOIN p_fun_res_fecha_realizacion_polisomnografia ON p_fun_res_fecha_realizacion_polisomnografia.row_id = r.id LEFT JOIN p_fun_res_sas_apneas_no_claramente_obstructivas ON p_fun_res_sas_apneas_no_claramente_obstructivas.row_id = r.id LEFT JOIN p_fun_res_cpap ON p_fun_res_cpap.row_id = r.id LEFT JOIN p_fun_res_cumplimiento_cpap ON p_fun_res_cumplimiento_cpap.row_id = r.id LEFT JOIN p_fun_res_indicacion_vmni ON p_fun_res_indicacion_vmni.row_id = r.id LEFT JOIN p_fun_res_portador_vmni ON p_fun_res_portador_vmni.row_id = r.id LEFT JOIN p_fun_res_retirada_vmni ON p_fun_res_retirada_vmni.row_id = r.id LEFT JOIN p_fun_res_complicacion_vmni ON p_fun_res_complicacion_vmni.row_id = r.id LEFT JOIN p_fun_res_complicacion_vmni_cual ON p_fun_res_complicacion_vmni_cual.row_id = r.id
  WHERE r.pid IS NOT NULL AND r.fecha_visita_fun_res IS NOT NULL
)
SELECT *, pcf = '<60' AS pcf_por_debajo_del_umbral, pim = '<60' AS pim_por_debajo_del_umbral,
  sao2_media = '<90' AS sao2_media_por_debajo_del_umbral
FROM respiratory
