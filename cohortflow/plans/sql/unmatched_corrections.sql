-- Corrections whose table, row or (cleaned) column does not exist.
SELECT * FROM (
  SELECT patch_id, table_name, row_id, column_name,
    CASE
      WHEN table_name NOT IN ('datos_antro', 'fun_res') THEN 'unknown table'
      WHEN table_name = 'datos_antro' AND NOT EXISTS (SELECT 1 FROM datos_antro n WHERE n.id = p.row_id) THEN 'unknown row'
      WHEN table_name = 'fun_res' AND NOT EXISTS (SELECT 1 FROM fun_res r WHERE r.id = p.row_id) THEN 'unknown row'
      WHEN table_name = 'datos_antro' AND column_name NOT IN ('id', 'pid', 'fecha_visita', 'estatura', 'peso', 'peso_premorbido', 'peso_colocacion_peg', 'imc', 'indicacion_peg', 'motivo_indicacion_disfagia', 'motivo_indicacion_perdida_peso', 'motivo_indicacion_insuf_respiratoria', 'fecha_indicacion_peg', 'portador_peg', 'fecha_colocacion_peg', 'complicacion_peg', 'fecha_complicacion_peg', 'uso_peg', 'retirada_peg', 'espesante', 'disfagia', 'supl_oral', 'fecha_inicio_supl_oral', 'supl_enteral', 'fecha_inicio_supl_enteral', 'estreñimiento', 'laxante', 'created_datetime', 'updated_datetime') THEN 'unknown column'
      WHEN table_name = 'fun_res' AND column_name NOT IN ('id', 'pid', 'fecha_visita', 'patologia_respiratoria_previa', 'tipo_patologia_respiratoria_epoc', 'tipo_patologia_respiratoria_asma', 'tipo_patologia_respiratoria_intersticial', 'sintomas_hipoventilacion_nocturna', 'sintomas_disnea_de_esfuerzo', 'sintomas_ortopnea', 'pcf', 'pim', 'pem', 'sao2_media', 'odi3', 'ct90', 'polisomnografia', 'fecha_realizacion_polisomnografia', 'sas_apneas_no_claramente_obstructivas', 'cpap', 'cumplimiento_cpap', 'indicacion_vmni', 'portador_vmni', 'retirada_vmni', 'complicacion_vmni', 'complicacion_vmni_cual', 'created_datetime', 'updated_datetime') THEN 'unknown column'
    END AS problem
  FROM patches p
) WHERE problem IS NOT NULL
