-- Per parsed column of each cleaned table: stored NULLs, markers, rejected and valid values.
WITH
kept_pacientes AS (SELECT id AS "id", pid AS "pid", nhc AS "nhc", sexo AS "sexo", cip AS "cip", fecha_nacimiento AS "fecha_nacimiento", exitus AS "exitus", fecha_exitus AS "fecha_exitus", estudios AS "estudios", estudios_otro_cual AS "estudios_otros", situacion_laboral_actual AS "situacion_laboral_al_inicio", situacion_laboral_actual_otra AS "situacion_laboral_al_inicio_otro", ultima_ocupacion AS "ultima_ocupacion_al_inicio", municipio_residencia AS "municipio_residencia", created_datetime AS "created_datetime", updated_datetime AS "updated_datetime" FROM pacientes),
kept_clinicos AS (SELECT c.id AS "id", c.pid AS "pid", c.fecha_visita_datos_clinicos AS "fecha_primera_visita", c.fecha_diagnostico_ELA AS "fecha_diagnostico", c.fumador AS "fumador", c.otros_antecedentes_de_interes AS "antecedentes_otros", c.historia_familiar AS "historia_familiar", c.historia_familiar_cual AS "historia_familiar_otros", c.historia_familiar_alzheimer AS "historia_familiar_alzheimer", c.historia_familiar_alzheimer_quien AS "historia_familiar_alzheimer_grado", c.historia_familiar_parkinson AS "historia_familiar_parkinson", c.historia_familiar_parkinson_quien AS "historia_familiar_parkinson_grado", c.historia_familiar_motoneurona AS "historia_familiar_motoneurona", c.historia_familiar_motoneurona_quien AS "historia_familiar_motoneurona_grado", c.deterioro_cognitivo AS "deterioro_cognitivo", c.estudio_cognitivo AS "resultado_estudio_cognitivo", c.estudio_cognitivo_otros AS "resultado_estudio_cognitivo_otros", c.estudio_genetico_c9 AS "estudio_genetico_c9", c.estudio_genetico_sod1 AS "estudio_genetico_sod1", c.resultado_estudio_c9 AS "estudio_gen_c9", c.resultado_estudio_sod1 AS "estudio_gen_sod1", c.estudio_genetico_otro AS "estudio_gen_otros", c.fenotipo_al_diagnostico AS "fenotipo_al_diagnostico", c.fenotipo_al_exitus AS "fenotipo_al_exitus", c.fenotipo_al_exitus_otro AS "fenotipo_al_exitus_otro", c.distribucion_al_inicio AS "distribucion_al_inicio", c.riluzol AS "riluzol", c.fecha_inicio_riluzol AS "fecha_inicio_riluzol", c.created_datetime AS "created_datetime", c.updated_datetime AS "updated_datetime" FROM datos_clinicos c WHERE NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.pid = CASE WHEN c.pid IN ('-', 'NS/NC') THEN NULL ELSE c.pid END)),
p_datos_antro_pid AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'pid'
  ) WHERE rn = 1
),
p_datos_antro_fecha_visita AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_visita'
  ) WHERE rn = 1
),
p_datos_antro_estatura AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'estatura'
  ) WHERE rn = 1
),
p_datos_antro_peso AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'peso'
  ) WHERE rn = 1
),
p_datos_antro_peso_premorbido AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'peso_premorbido'
  ) WHERE rn = 1
),
p_datos_antro_peso_colocacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'peso_colocacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_imc AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'imc'
  ) WHERE rn = 1
),
p_datos_antro_indicacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'indicacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_motivo_indicacion_disfagia AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'motivo_indicacion_disfagia'
  ) WHERE rn = 1
),
p_datos_antro_motivo_indicacion_perdida_peso AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'motivo_indicacion_perdida_peso'
  ) WHERE rn = 1
),
p_datos_antro_motivo_indicacion_insuf_respiratoria AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'motivo_indicacion_insuf_respiratoria'
  ) WHERE rn = 1
),
p_datos_antro_fecha_indicacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_indicacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_portador_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'portador_peg'
  ) WHERE rn = 1
),
p_datos_antro_fecha_colocacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_colocacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_complicacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'complicacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_fecha_complicacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_complicacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_uso_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'uso_peg'
  ) WHERE rn = 1
),
p_datos_antro_retirada_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'retirada_peg'
  ) WHERE rn = 1
),
p_datos_antro_espesante AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'espesante'
  ) WHERE rn = 1
),
p_datos_antro_disfagia AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'disfagia'
  ) WHERE rn = 1
),
p_datos_antro_supl_oral AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'supl_oral'
  ) WHERE rn = 1
),
p_datos_antro_fecha_inicio_supl_oral AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_inicio_supl_oral'
  ) WHERE rn = 1
),
p_datos_antro_supl_enteral AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'supl_enteral'
  ) WHERE rn = 1
),
p_datos_antro_fecha_inicio_supl_enteral AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_inicio_supl_enteral'
  ) WHERE rn = 1
),
p_datos_antro_estreñimiento AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'estreñimiento'
  ) WHERE rn = 1
),
p_datos_antro_laxante AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'laxante'
  ) WHERE rn = 1
),
kept_datos_antro AS (SELECT CASE WHEN p_datos_antro_pid.row_id IS NOT NULL THEN p_datos_antro_pid.value ELSE n.pid END AS "pid", CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END AS "fecha_visita", CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END AS "estatura", CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END AS "peso", CASE WHEN p_datos_antro_peso_premorbido.row_id IS NOT NULL THEN p_datos_antro_peso_premorbido.value ELSE n.peso_premorbido END AS "peso_premorbido", CASE WHEN p_datos_antro_peso_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_peso_colocacion_peg.value ELSE n.peso_colocacion_peg END AS "peso_colocacion_peg", CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END AS "imc", CASE WHEN p_datos_antro_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_indicacion_peg.value ELSE n.indicacion_peg END AS "indicacion_peg", CASE WHEN p_datos_antro_motivo_indicacion_disfagia.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_disfagia.value ELSE n.motivo_indicacion_disfagia END AS "motivo_indicacion_disfagia", CASE WHEN p_datos_antro_motivo_indicacion_perdida_peso.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_perdida_peso.value ELSE n.motivo_indicacion_perdida_peso END AS "motivo_indicacion_perdida_peso", CASE WHEN p_datos_antro_motivo_indicacion_insuf_respiratoria.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_insuf_respiratoria.value ELSE n.motivo_indicacion_insuf_respiratoria END AS "motivo_indicacion_insuf_respiratoria", CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END AS "fecha_indicacion_peg", CASE WHEN p_datos_antro_portador_peg.row_id IS NOT NULL THEN p_datos_antro_portador_peg.value ELSE n.portador_peg END AS "portador_peg", CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END AS "fecha_colocacion_peg", CASE WHEN p_datos_antro_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_complicacion_peg.value ELSE n.complicacion_peg END AS "complicacion_peg", CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END AS "fecha_complicacion_peg", CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END AS "uso_peg", CASE WHEN p_datos_antro_retirada_peg.row_id IS NOT NULL THEN p_datos_antro_retirada_peg.value ELSE n.retirada END AS "retirada_peg", CASE WHEN p_datos_antro_espesante.row_id IS NOT NULL THEN p_datos_antro_espesante.value ELSE n.espesante END AS "espesante", CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END AS "disfagia", CASE WHEN p_datos_antro_supl_oral.row_id IS NOT NULL THEN p_datos_antro_supl_oral.value ELSE n.suplementacion_nutricional_oral END AS "supl_oral", CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END AS "fecha_inicio_supl_oral", CASE WHEN p_datos_antro_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_supl_enteral.value ELSE n.suplementacion_nutricional_entera END AS "supl_enteral", CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END AS "fecha_inicio_supl_enteral", CASE WHEN p_datos_antro_estreñimiento.row_id IS NOT NULL THEN p_datos_antro_estreñimiento.value ELSE n.restrenimiento END AS "estreñimiento", CASE WHEN p_datos_antro_laxante.row_id IS NOT NULL THEN p_datos_antro_laxante.value ELSE n.laxante END AS "laxante" FROM datos_antro n LEFT JOIN p_datos_antro_pid ON p_datos_antro_pid.row_id = n.id LEFT JOIN p_datos_antro_fecha_visita ON p_datos_antro_fecha_visita.row_id = n.id LEFT JOIN p_datos_antro_estatura ON p_datos_antro_estatura.row_id = n.id LEFT JOIN p_datos_antro_peso ON p_datos_antro_peso.row_id = n.id LEFT JOIN p_datos_antro_peso_premorbido ON p_datos_antro_peso_premorbido.row_id = n.id LEFT JOIN p_datos_antro_peso_colocacion_peg ON p_datos_antro_peso_colocacion_peg.row_id = n.id LEFT JOIN p_datos_antro_imc ON p_datos_antro_imc.row_id = n.id LEFT JOIN p_datos_antro_indicacion_peg ON p_datos_antro_indicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_motivo_indicacion_disfagia ON p_datos_antro_motivo_indicacion_disfagia.row_id = n.id LEFT JOIN p_datos_antro_motivo_indicacion_perdida_peso ON p_datos_antro_motivo_indicacion_perdida_peso.row_id = n.id LEFT JOIN p_datos_antro_motivo_indicacion_insuf_respiratoria ON p_datos_antro_motivo_indicacion_insuf_respiratoria.row_id = n.id LEFT JOIN p_datos_antro_fecha_indicacion_peg ON p_datos_antro_fecha_indicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_portador_peg ON p_datos_antro_portador_peg.row_id = n.id LEFT JOIN p_datos_antro_fecha_colocacion_peg ON p_datos_antro_fecha_colocacion_peg.row_id = n.id LEFT JOIN p_datos_antro_complicacion_peg ON p_datos_antro_complicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_fecha_complicacion_peg ON p_datos_antro_fecha_complicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_uso_peg ON p_datos_antro_uso_peg.row_id = n.id LEFT JOIN p_datos_antro_retirada_peg ON p_datos_antro_retirada_peg.row_id = n.id LEFT JOIN p_datos_antro_espesante ON p_datos_antro_espesante.row_id = n.id LEFT JOIN p_datos_antro_disfagia ON p_datos_antro_disfagia.row_id = n.id LEFT JOIN p_datos_antro_supl_oral ON p_datos_antro_supl_oral.row_id = n.id LEFT JOIN p_datos_antro_fecha_inicio_supl_oral ON p_datos_antro_fecha_inicio_supl_oral.row_id = n.id LEFT JOIN p_datos_antro_supl_enteral ON p_datos_antro_supl_enteral.row_id = n.id LEFT JOIN p_datos_antro_fecha_inicio_supl_enteral ON p_datos_antro_fecha_inicio_supl_enteral.row_id = n.id LEFT JOIN p_datos_antro_estreñimiento ON p_datos_antro_estreñimiento.row_id = n.id LEFT JOIN p_datos_antro_laxante ON p_datos_antro_laxante.row_id = n.id WHERE n.pid IS NOT NULL AND n.fecha_visita_datos_antro IS NOT NULL),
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
kept_fun_res AS (SELECT CASE WHEN p_fun_res_pid.row_id IS NOT NULL THEN p_fun_res_pid.value ELSE r.pid END AS "pid", CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END AS "fecha_visita", CASE WHEN p_fun_res_patologia_respiratoria_previa.row_id IS NOT NULL THEN p_fun_res_patologia_respiratoria_previa.value ELSE r.patologia_respiratoria_previa END AS "patologia_respiratoria_previa", CASE WHEN p_fun_res_tipo_patologia_respiratoria_epoc.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_epoc.value ELSE r.tipo_patologia_respiratoria_epoc END AS "tipo_patologia_respiratoria_epoc", CASE WHEN p_fun_res_tipo_patologia_respiratoria_asma.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_asma.value ELSE r.tipo_patologia_respiratoria_asma END AS "tipo_patologia_respiratoria_asma", CASE WHEN p_fun_res_tipo_patologia_respiratoria_intersticial.row_id IS NOT NULL THEN p_fun_res_tipo_patologia_respiratoria_intersticial.value ELSE r.tipo_patologia_respiratoria_patologia_instersticial END AS "tipo_patologia_respiratoria_intersticial", CASE WHEN p_fun_res_sintomas_hipoventilacion_nocturna.row_id IS NOT NULL THEN p_fun_res_sintomas_hipoventilacion_nocturna.value ELSE r.sintomas_sintomas_de_hipoventilacion_nocturna END AS "sintomas_hipoventilacion_nocturna", CASE WHEN p_fun_res_sintomas_disnea_de_esfuerzo.row_id IS NOT NULL THEN p_fun_res_sintomas_disnea_de_esfuerzo.value ELSE r.sintomas_disnea_de_esfuerzo END AS "sintomas_disnea_de_esfuerzo", CASE WHEN p_fun_res_sintomas_ortopnea.row_id IS NOT NULL THEN p_fun_res_sintomas_ortopnea.value ELSE r.sintomas_ortopnea END AS "sintomas_ortopnea", CASE WHEN p_fun_res_pcf.row_id IS NOT NULL THEN p_fun_res_pcf.value ELSE r.pcf END AS "pcf", CASE WHEN p_fun_res_pim.row_id IS NOT NULL THEN p_fun_res_pim.value ELSE r.pim END AS "pim", CASE WHEN p_fun_res_pem.row_id IS NOT NULL THEN p_fun_res_pem.value ELSE r.pem END AS "pem", CASE WHEN p_fun_res_sao2_media.row_id IS NOT NULL THEN p_fun_res_sao2_media.value ELSE r.sao2_media END AS "sao2_media", CASE WHEN p_fun_res_odi3.row_id IS NOT NULL THEN p_fun_res_odi3.value ELSE r.odi3 END AS "odi3", CASE WHEN p_fun_res_ct90.row_id IS NOT NULL THEN p_fun_res_ct90.value ELSE r.ct90 END AS "ct90", CASE WHEN p_fun_res_polisomnografia.row_id IS NOT NULL THEN p_fun_res_polisomnografia.value ELSE r.polisomnografia END AS "polisomnografia", CASE WHEN p_fun_res_fecha_realizacion_polisomnografia.row_id IS NOT NULL THEN p_fun_res_fecha_realizacion_polisomnografia.value ELSE r.fecha_realizacion_polisomnografia END AS "fecha_realizacion_polisomnografia", CASE WHEN p_fun_res_sas_apneas_no_claramente_obstructivas.row_id IS NOT NULL THEN p_fun_res_sas_apneas_no_claramente_obstructivas.value ELSE r.sas_apneas_no_claramanete_obstructivas END AS "sas_apneas_no_claramente_obstructivas", CASE WHEN p_fun_res_cpap.row_id IS NOT NULL THEN p_fun_res_cpap.value ELSE r.cpap END AS "cpap", CASE WHEN p_fun_res_cumplimiento_cpap.row_id IS NOT NULL THEN p_fun_res_cumplimiento_cpap.value ELSE r.cumplimiento_cpap END AS "cumplimiento_cpap", CASE WHEN p_fun_res_indicacion_vmni.row_id IS NOT NULL THEN p_fun_res_indicacion_vmni.value ELSE r.vmni_indicacion END AS "indicacion_vmni", CASE WHEN p_fun_res_portador_vmni.row_id IS NOT NULL THEN p_fun_res_portador_vmni.value ELSE r.portador_vmni END AS "portador_vmni", CASE WHEN p_fun_res_retirada_vmni.row_id IS NOT NULL THEN p_fun_res_retirada_vmni.value ELSE r.retirada_vmni END AS "retirada_vmni", CASE WHEN p_fun_res_complicacion_vmni.row_id IS NOT NULL THEN p_fun_res_complicacion_vmni.value ELSE r.complicacion_vmni END AS "complicacion_vmni", CASE WHEN p_fun_res_complicacion_vmni_cual.row_id IS NOT NULL THEN p_fun_res_complicacion_vmni_cual.value ELSE r.complicacion_vmni_cual END AS "complicacion_vmni_cual" FROM fun_res r LEFT JOIN p_fun_res_pid ON p_fun_res_pid.row_id = r.id LEFT JOIN p_fun_res_fecha_visita ON p_fun_res_fecha_visita.row_id = r.id LEFT JOIN p_fun_res_patologia_respiratoria_previa ON p_fun_res_patologia_respiratoria_previa.row_id = r.id LEFT JOIN p_fun_res_tipo_patologia_respiratoria_epoc ON p_fun_res_tipo_patologia_respiratoria_epoc.row_id = r.id LEFT JOIN p_fun_res_tipo_patologia_respiratoria_asma ON p_fun_res_tipo_patologia_respiratoria_asma.row_id = r.id LEFT JOIN p_fun_res_tipo_patologia_respiratoria_intersticial ON p_fun_res_tipo_patologia_respiratoria_intersticial.row_id = r.id LEFT JOIN p_fun_res_sintomas_hipoventilacion_nocturna ON p_fun_res_sintomas_hipoventilacion_nocturna.row_id = r.id LEFT JOIN p_fun_res_sintomas_disnea_de_esfuerzo ON p_fun_res_sintomas_disnea_de_esfuerzo.row_id = r.id LEFT JOIN p_fun_res_sintomas_ortopnea ON p_fun_res_sintomas_ortopnea.row_id = r.id LEFT JOIN p_fun_res_pcf ON p_fun_res_pcf.row_id = r.id LEFT JOIN p_fun_res_pim ON p_fun_res_pim.row_id = r.id LEFT JOIN p_fun_res_pem ON p_fun_res_pem.row_id = r.id LEFT JOIN p_fun_res_sao2_media ON p_fun_res_sao2_media.row_id = r.id LEFT JOIN p_fun_res_odi3 ON p_fun_res_odi3.row_id = r.id LEFT JOIN p_fun_res_ct90 ON p_fun_res_ct90.row_id = r.id LEFT JOIN p_fun_res_polisomnografia ON p_fun_res_polisomnografia.row_id = r.id LEFT JOIN p_fun_res_fecha_realizacion_polisomnografia ON p_fun_res_fecha_realizacion_polisomnografia.row_id = r.id LEFT JOIN p_fun_res_sas_apneas_no_claramente_obstructivas ON p_fun_res_sas_apneas_no_claramente_obstructivas.row_id = r.id LEFT JOIN p_fun_res_cpap ON p_fun_res_cpap.row_id = r.id LEFT JOIN p_fun_res_cumplimiento_cpap ON p_fun_res_cumplimiento_cpap.row_id = r.id LEFT JOIN p_fun_res_indicacion_vmni ON p_fun_res_indicacion_vmni.row_id = r.id LEFT JOIN p_fun_res_portador_vmni ON p_fun_res_portador_vmni.row_id = r.id LEFT JOIN p_fun_res_retirada_vmni ON p_fun_res_retirada_vmni.row_id = r.id LEFT JOIN p_fun_res_complicacion_vmni ON p_fun_res_complicacion_vmni.row_id = r.id LEFT JOIN p_fun_res_complicacion_vmni_cual ON p_fun_res_complicacion_vmni_cual.row_id = r.id WHERE r.pid IS NOT NULL AND r.fecha_visita_fun_res IS NOT NULL),
kept_esc AS (SELECT id AS "id", pid AS "pid", fecha_visita_esc_val_ela AS "fecha_visita", lenguaje AS "lenguaje", salivacion AS "salivacion", deglucion AS "deglucion", escritura AS "escritura", cortar_sin_peg AS "cortar_sin_peg", cortar_con_peg AS "cortar_con_peg", vestido AS "vestido", cama AS "cama", caminar AS "caminar", subir_escaleras AS "subir_escaleras", disnea AS "disnea", ortopnea AS "ortopnea", insuficiencia_respiratoria AS "insuf_resp", total AS "total", total_bulbar AS "total_bulbar", mitos AS "mitos", kings AS "kings_r", created_datetime AS "created_datetime", updated_datetime AS "updated_datetime" FROM esc_val_ela WHERE pid IS NOT NULL AND fecha_visita_esc_val_ela IS NOT NULL)
SELECT 'pacientes' AS table_name, 'nhc' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "nhc" IS NULL) AS n_null,
  count(*) FILTER (WHERE "nhc" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "nhc" IS NOT NULL AND "nhc" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "nhc" IN ('-', 'NS/NC', '') THEN NULL ELSE "nhc" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "nhc" IN ('-', 'NS/NC', '') THEN NULL ELSE "nhc" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "nhc" IN ('-', 'NS/NC', '') THEN NULL ELSE "nhc" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "nhc" IN ('-', 'NS/NC', '') THEN NULL ELSE "nhc" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_pacientes
UNION ALL
SELECT 'pacientes' AS table_name, 'fecha_nacimiento' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_nacimiento" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_nacimiento" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_nacimiento" IS NOT NULL AND "fecha_nacimiento" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_nacimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_nacimiento" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_pacientes
UNION ALL
SELECT 'pacientes' AS table_name, 'fecha_exitus' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_exitus" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_exitus" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_exitus" IS NOT NULL AND "fecha_exitus" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_exitus" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_pacientes
UNION ALL
SELECT 'pacientes' AS table_name, 'exitus' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "exitus" IS NULL) AS n_null,
  count(*) FILTER (WHERE "exitus" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "exitus" IS NOT NULL AND "exitus" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "exitus" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "exitus" IN ('-', 'NS/NC', '') THEN NULL ELSE "exitus" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_pacientes
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'fecha_primera_visita' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_primera_visita" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_primera_visita" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_primera_visita" IS NOT NULL AND "fecha_primera_visita" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_primera_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_primera_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'fecha_diagnostico' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_diagnostico" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_diagnostico" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_diagnostico" IS NOT NULL AND "fecha_diagnostico" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_diagnostico" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_diagnostico" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'fecha_inicio_riluzol' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_inicio_riluzol" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_inicio_riluzol" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_inicio_riluzol" IS NOT NULL AND "fecha_inicio_riluzol" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_riluzol" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'historia_familiar' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "historia_familiar" IS NULL) AS n_null,
  count(*) FILTER (WHERE "historia_familiar" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "historia_familiar" IS NOT NULL AND "historia_familiar" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "historia_familiar" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "historia_familiar" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'historia_familiar_motoneurona' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "historia_familiar_motoneurona" IS NULL) AS n_null,
  count(*) FILTER (WHERE "historia_familiar_motoneurona" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "historia_familiar_motoneurona" IS NOT NULL AND "historia_familiar_motoneurona" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "historia_familiar_motoneurona" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar_motoneurona" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "historia_familiar_motoneurona" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar_motoneurona" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'historia_familiar_alzheimer' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "historia_familiar_alzheimer" IS NULL) AS n_null,
  count(*) FILTER (WHERE "historia_familiar_alzheimer" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "historia_familiar_alzheimer" IS NOT NULL AND "historia_familiar_alzheimer" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "historia_familiar_alzheimer" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar_alzheimer" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "historia_familiar_alzheimer" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar_alzheimer" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'historia_familiar_parkinson' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "historia_familiar_parkinson" IS NULL) AS n_null,
  count(*) FILTER (WHERE "historia_familiar_parkinson" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "historia_familiar_parkinson" IS NOT NULL AND "historia_familiar_parkinson" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "historia_familiar_parkinson" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar_parkinson" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "historia_familiar_parkinson" IN ('-', 'NS/NC', '') THEN NULL ELSE "historia_familiar_parkinson" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'deterioro_cognitivo' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "deterioro_cognitivo" IS NULL) AS n_null,
  count(*) FILTER (WHERE "deterioro_cognitivo" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "deterioro_cognitivo" IS NOT NULL AND "deterioro_cognitivo" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "deterioro_cognitivo" IN ('-', 'NS/NC', '') THEN NULL ELSE "deterioro_cognitivo" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "deterioro_cognitivo" IN ('-', 'NS/NC', '') THEN NULL ELSE "deterioro_cognitivo" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_clinicos' AS table_name, 'riluzol' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "riluzol" IS NULL) AS n_null,
  count(*) FILTER (WHERE "riluzol" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "riluzol" IS NOT NULL AND "riluzol" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "riluzol" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "riluzol" IN ('-', 'NS/NC', '') THEN NULL ELSE "riluzol" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_clinicos
UNION ALL
SELECT 'datos_antro' AS table_name, 'fecha_visita' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_visita" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_visita" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_visita" IS NOT NULL AND "fecha_visita" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'fecha_indicacion_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_indicacion_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_indicacion_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_indicacion_peg" IS NOT NULL AND "fecha_indicacion_peg" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_indicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'fecha_colocacion_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_colocacion_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_colocacion_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_colocacion_peg" IS NOT NULL AND "fecha_colocacion_peg" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_colocacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'fecha_complicacion_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_complicacion_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_complicacion_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_complicacion_peg" IS NOT NULL AND "fecha_complicacion_peg" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_complicacion_peg" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'fecha_inicio_supl_oral' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_inicio_supl_oral" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_inicio_supl_oral" IS NOT NULL AND "fecha_inicio_supl_oral" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_oral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'fecha_inicio_supl_enteral' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_inicio_supl_enteral" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_inicio_supl_enteral" IS NOT NULL AND "fecha_inicio_supl_enteral" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_inicio_supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_inicio_supl_enteral" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'estatura' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "estatura" IS NULL) AS n_null,
  count(*) FILTER (WHERE "estatura" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "estatura" IS NOT NULL AND "estatura" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "estatura" IN ('-', 'NS/NC', '') THEN NULL ELSE "estatura" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "estatura" IN ('-', 'NS/NC', '') THEN NULL ELSE "estatura" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "estatura" IN ('-', 'NS/NC', '') THEN NULL ELSE "estatura" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "estatura" IN ('-', 'NS/NC', '') THEN NULL ELSE "estatura" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'peso' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "peso" IS NULL) AS n_null,
  count(*) FILTER (WHERE "peso" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "peso" IS NOT NULL AND "peso" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "peso" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "peso" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "peso" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "peso" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'peso_premorbido' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "peso_premorbido" IS NULL) AS n_null,
  count(*) FILTER (WHERE "peso_premorbido" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "peso_premorbido" IS NOT NULL AND "peso_premorbido" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "peso_premorbido" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_premorbido" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "peso_premorbido" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_premorbido" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "peso_premorbido" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_premorbido" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "peso_premorbido" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_premorbido" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'peso_colocacion_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "peso_colocacion_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "peso_colocacion_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "peso_colocacion_peg" IS NOT NULL AND "peso_colocacion_peg" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "peso_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_colocacion_peg" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "peso_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_colocacion_peg" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "peso_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_colocacion_peg" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "peso_colocacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "peso_colocacion_peg" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'imc' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "imc" IS NULL) AS n_null,
  count(*) FILTER (WHERE "imc" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "imc" IS NOT NULL AND "imc" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "imc" IN ('-', 'NS/NC', '') THEN NULL ELSE "imc" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "imc" IN ('-', 'NS/NC', '') THEN NULL ELSE "imc" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "imc" IN ('-', 'NS/NC', '') THEN NULL ELSE "imc" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "imc" IN ('-', 'NS/NC', '') THEN NULL ELSE "imc" END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'indicacion_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "indicacion_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "indicacion_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "indicacion_peg" IS NOT NULL AND "indicacion_peg" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "indicacion_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "indicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "indicacion_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'portador_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "portador_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "portador_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "portador_peg" IS NOT NULL AND "portador_peg" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "portador_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "portador_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "portador_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "portador_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'complicacion_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "complicacion_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "complicacion_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "complicacion_peg" IS NOT NULL AND "complicacion_peg" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "complicacion_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "complicacion_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "complicacion_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'retirada_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "retirada_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "retirada_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "retirada_peg" IS NOT NULL AND "retirada_peg" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "retirada_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "retirada_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "retirada_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "retirada_peg" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'espesante' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "espesante" IS NULL) AS n_null,
  count(*) FILTER (WHERE "espesante" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "espesante" IS NOT NULL AND "espesante" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "espesante" IN ('-', 'NS/NC', '') THEN NULL ELSE "espesante" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "espesante" IN ('-', 'NS/NC', '') THEN NULL ELSE "espesante" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'supl_oral' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "supl_oral" IS NULL) AS n_null,
  count(*) FILTER (WHERE "supl_oral" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "supl_oral" IS NOT NULL AND "supl_oral" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "supl_oral" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "supl_oral" IN ('-', 'NS/NC', '') THEN NULL ELSE "supl_oral" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'supl_enteral' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "supl_enteral" IS NULL) AS n_null,
  count(*) FILTER (WHERE "supl_enteral" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "supl_enteral" IS NOT NULL AND "supl_enteral" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "supl_enteral" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "supl_enteral" IN ('-', 'NS/NC', '') THEN NULL ELSE "supl_enteral" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'estreñimiento' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "estreñimiento" IS NULL) AS n_null,
  count(*) FILTER (WHERE "estreñimiento" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "estreñimiento" IS NOT NULL AND "estreñimiento" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "estreñimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "estreñimiento" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "estreñimiento" IN ('-', 'NS/NC', '') THEN NULL ELSE "estreñimiento" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'laxante' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "laxante" IS NULL) AS n_null,
  count(*) FILTER (WHERE "laxante" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "laxante" IS NOT NULL AND "laxante" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "laxante" IN ('-', 'NS/NC', '') THEN NULL ELSE "laxante" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "laxante" IN ('-', 'NS/NC', '') THEN NULL ELSE "laxante" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'motivo_indicacion_disfagia' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "motivo_indicacion_disfagia" IS NULL) AS n_null,
  count(*) FILTER (WHERE "motivo_indicacion_disfagia" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "motivo_indicacion_disfagia" IS NOT NULL AND "motivo_indicacion_disfagia" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "motivo_indicacion_disfagia" IN ('-', 'NS/NC', '') THEN NULL ELSE "motivo_indicacion_disfagia" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "motivo_indicacion_disfagia" IN ('-', 'NS/NC', '') THEN NULL ELSE "motivo_indicacion_disfagia" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'motivo_indicacion_perdida_peso' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "motivo_indicacion_perdida_peso" IS NULL) AS n_null,
  count(*) FILTER (WHERE "motivo_indicacion_perdida_peso" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "motivo_indicacion_perdida_peso" IS NOT NULL AND "motivo_indicacion_perdida_peso" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "motivo_indicacion_perdida_peso" IN ('-', 'NS/NC', '') THEN NULL ELSE "motivo_indicacion_perdida_peso" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "motivo_indicacion_perdida_peso" IN ('-', 'NS/NC', '') THEN NULL ELSE "motivo_indicacion_perdida_peso" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'datos_antro' AS table_name, 'motivo_indicacion_insuf_respiratoria' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "motivo_indicacion_insuf_respiratoria" IS NULL) AS n_null,
  count(*) FILTER (WHERE "motivo_indicacion_insuf_respiratoria" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "motivo_indicacion_insuf_respiratoria" IS NOT NULL AND "motivo_indicacion_insuf_respiratoria" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "motivo_indicacion_insuf_respiratoria" IN ('-', 'NS/NC', '') THEN NULL ELSE "motivo_indicacion_insuf_respiratoria" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "motivo_indicacion_insuf_respiratoria" IN ('-', 'NS/NC', '') THEN NULL ELSE "motivo_indicacion_insuf_respiratoria" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_datos_antro
UNION ALL
SELECT 'fun_res' AS table_name, 'fecha_visita' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_visita" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_visita" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_visita" IS NOT NULL AND "fecha_visita" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'fecha_realizacion_polisomnografia' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_realizacion_polisomnografia" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_realizacion_polisomnografia" IS NOT NULL AND "fecha_realizacion_polisomnografia" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_realizacion_polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_realizacion_polisomnografia" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'tipo_patologia_respiratoria_epoc' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_epoc" IS NULL) AS n_null,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_epoc" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_epoc" IS NOT NULL AND "tipo_patologia_respiratoria_epoc" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "tipo_patologia_respiratoria_epoc" IN ('-', 'NS/NC', '') THEN NULL ELSE "tipo_patologia_respiratoria_epoc" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "tipo_patologia_respiratoria_epoc" IN ('-', 'NS/NC', '') THEN NULL ELSE "tipo_patologia_respiratoria_epoc" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'tipo_patologia_respiratoria_asma' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_asma" IS NULL) AS n_null,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_asma" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_asma" IS NOT NULL AND "tipo_patologia_respiratoria_asma" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "tipo_patologia_respiratoria_asma" IN ('-', 'NS/NC', '') THEN NULL ELSE "tipo_patologia_respiratoria_asma" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "tipo_patologia_respiratoria_asma" IN ('-', 'NS/NC', '') THEN NULL ELSE "tipo_patologia_respiratoria_asma" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'tipo_patologia_respiratoria_intersticial' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_intersticial" IS NULL) AS n_null,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_intersticial" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "tipo_patologia_respiratoria_intersticial" IS NOT NULL AND "tipo_patologia_respiratoria_intersticial" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "tipo_patologia_respiratoria_intersticial" IN ('-', 'NS/NC', '') THEN NULL ELSE "tipo_patologia_respiratoria_intersticial" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "tipo_patologia_respiratoria_intersticial" IN ('-', 'NS/NC', '') THEN NULL ELSE "tipo_patologia_respiratoria_intersticial" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'sintomas_hipoventilacion_nocturna' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "sintomas_hipoventilacion_nocturna" IS NULL) AS n_null,
  count(*) FILTER (WHERE "sintomas_hipoventilacion_nocturna" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "sintomas_hipoventilacion_nocturna" IS NOT NULL AND "sintomas_hipoventilacion_nocturna" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "sintomas_hipoventilacion_nocturna" IN ('-', 'NS/NC', '') THEN NULL ELSE "sintomas_hipoventilacion_nocturna" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "sintomas_hipoventilacion_nocturna" IN ('-', 'NS/NC', '') THEN NULL ELSE "sintomas_hipoventilacion_nocturna" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'sintomas_disnea_de_esfuerzo' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "sintomas_disnea_de_esfuerzo" IS NULL) AS n_null,
  count(*) FILTER (WHERE "sintomas_disnea_de_esfuerzo" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "sintomas_disnea_de_esfuerzo" IS NOT NULL AND "sintomas_disnea_de_esfuerzo" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "sintomas_disnea_de_esfuerzo" IN ('-', 'NS/NC', '') THEN NULL ELSE "sintomas_disnea_de_esfuerzo" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "sintomas_disnea_de_esfuerzo" IN ('-', 'NS/NC', '') THEN NULL ELSE "sintomas_disnea_de_esfuerzo" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'sintomas_ortopnea' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "sintomas_ortopnea" IS NULL) AS n_null,
  count(*) FILTER (WHERE "sintomas_ortopnea" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "sintomas_ortopnea" IS NOT NULL AND "sintomas_ortopnea" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "sintomas_ortopnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "sintomas_ortopnea" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "sintomas_ortopnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "sintomas_ortopnea" END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'patologia_respiratoria_previa' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "patologia_respiratoria_previa" IS NULL) AS n_null,
  count(*) FILTER (WHERE "patologia_respiratoria_previa" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "patologia_respiratoria_previa" IS NOT NULL AND "patologia_respiratoria_previa" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "patologia_respiratoria_previa" IN ('-', 'NS/NC', '') THEN NULL ELSE "patologia_respiratoria_previa" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "patologia_respiratoria_previa" IN ('-', 'NS/NC', '') THEN NULL ELSE "patologia_respiratoria_previa" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'cpap' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "cpap" IS NULL) AS n_null,
  count(*) FILTER (WHERE "cpap" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "cpap" IS NOT NULL AND "cpap" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "cpap" IN ('-', 'NS/NC', '') THEN NULL ELSE "cpap" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "cpap" IN ('-', 'NS/NC', '') THEN NULL ELSE "cpap" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'indicacion_vmni' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "indicacion_vmni" IS NULL) AS n_null,
  count(*) FILTER (WHERE "indicacion_vmni" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "indicacion_vmni" IS NOT NULL AND "indicacion_vmni" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "indicacion_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "indicacion_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "indicacion_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "indicacion_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'portador_vmni' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "portador_vmni" IS NULL) AS n_null,
  count(*) FILTER (WHERE "portador_vmni" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "portador_vmni" IS NOT NULL AND "portador_vmni" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "portador_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "portador_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "portador_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "portador_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'retirada_vmni' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "retirada_vmni" IS NULL) AS n_null,
  count(*) FILTER (WHERE "retirada_vmni" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "retirada_vmni" IS NOT NULL AND "retirada_vmni" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "retirada_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "retirada_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "retirada_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "retirada_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'polisomnografia' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "polisomnografia" IS NULL) AS n_null,
  count(*) FILTER (WHERE "polisomnografia" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "polisomnografia" IS NOT NULL AND "polisomnografia" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "polisomnografia" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "polisomnografia" IN ('-', 'NS/NC', '') THEN NULL ELSE "polisomnografia" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'fun_res' AS table_name, 'complicacion_vmni' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "complicacion_vmni" IS NULL) AS n_null,
  count(*) FILTER (WHERE "complicacion_vmni" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "complicacion_vmni" IS NOT NULL AND "complicacion_vmni" NOT IN ('-', 'NS/NC', '') AND (CASE CASE WHEN "complicacion_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "complicacion_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE CASE WHEN "complicacion_vmni" IN ('-', 'NS/NC', '') THEN NULL ELSE "complicacion_vmni" END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END) IS NOT NULL) AS n_valid
FROM kept_fun_res
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'fecha_visita' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "fecha_visita" IS NULL) AS n_null,
  count(*) FILTER (WHERE "fecha_visita" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "fecha_visita" IS NOT NULL AND "fecha_visita" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN "fecha_visita" IN ('-', 'NS/NC', '') THEN NULL ELSE "fecha_visita" END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'lenguaje' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "lenguaje" IS NULL) AS n_null,
  count(*) FILTER (WHERE "lenguaje" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "lenguaje" IS NOT NULL AND "lenguaje" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "lenguaje" IN ('-', 'NS/NC', '') THEN NULL ELSE "lenguaje" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "lenguaje" IN ('-', 'NS/NC', '') THEN NULL ELSE "lenguaje" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "lenguaje" IN ('-', 'NS/NC', '') THEN NULL ELSE "lenguaje" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "lenguaje" IN ('-', 'NS/NC', '') THEN NULL ELSE "lenguaje" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'salivacion' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "salivacion" IS NULL) AS n_null,
  count(*) FILTER (WHERE "salivacion" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "salivacion" IS NOT NULL AND "salivacion" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "salivacion" IN ('-', 'NS/NC', '') THEN NULL ELSE "salivacion" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "salivacion" IN ('-', 'NS/NC', '') THEN NULL ELSE "salivacion" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "salivacion" IN ('-', 'NS/NC', '') THEN NULL ELSE "salivacion" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "salivacion" IN ('-', 'NS/NC', '') THEN NULL ELSE "salivacion" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'deglucion' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "deglucion" IS NULL) AS n_null,
  count(*) FILTER (WHERE "deglucion" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "deglucion" IS NOT NULL AND "deglucion" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "deglucion" IN ('-', 'NS/NC', '') THEN NULL ELSE "deglucion" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "deglucion" IN ('-', 'NS/NC', '') THEN NULL ELSE "deglucion" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "deglucion" IN ('-', 'NS/NC', '') THEN NULL ELSE "deglucion" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "deglucion" IN ('-', 'NS/NC', '') THEN NULL ELSE "deglucion" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'escritura' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "escritura" IS NULL) AS n_null,
  count(*) FILTER (WHERE "escritura" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "escritura" IS NOT NULL AND "escritura" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "escritura" IN ('-', 'NS/NC', '') THEN NULL ELSE "escritura" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "escritura" IN ('-', 'NS/NC', '') THEN NULL ELSE "escritura" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "escritura" IN ('-', 'NS/NC', '') THEN NULL ELSE "escritura" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "escritura" IN ('-', 'NS/NC', '') THEN NULL ELSE "escritura" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'cortar_sin_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "cortar_sin_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "cortar_sin_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "cortar_sin_peg" IS NOT NULL AND "cortar_sin_peg" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "cortar_sin_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_sin_peg" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "cortar_sin_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_sin_peg" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "cortar_sin_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_sin_peg" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "cortar_sin_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_sin_peg" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'cortar_con_peg' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "cortar_con_peg" IS NULL) AS n_null,
  count(*) FILTER (WHERE "cortar_con_peg" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "cortar_con_peg" IS NOT NULL AND "cortar_con_peg" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "cortar_con_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_con_peg" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "cortar_con_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_con_peg" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "cortar_con_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_con_peg" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "cortar_con_peg" IN ('-', 'NS/NC', '') THEN NULL ELSE "cortar_con_peg" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'vestido' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "vestido" IS NULL) AS n_null,
  count(*) FILTER (WHERE "vestido" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "vestido" IS NOT NULL AND "vestido" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "vestido" IN ('-', 'NS/NC', '') THEN NULL ELSE "vestido" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "vestido" IN ('-', 'NS/NC', '') THEN NULL ELSE "vestido" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "vestido" IN ('-', 'NS/NC', '') THEN NULL ELSE "vestido" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "vestido" IN ('-', 'NS/NC', '') THEN NULL ELSE "vestido" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'cama' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "cama" IS NULL) AS n_null,
  count(*) FILTER (WHERE "cama" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "cama" IS NOT NULL AND "cama" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "cama" IN ('-', 'NS/NC', '') THEN NULL ELSE "cama" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "cama" IN ('-', 'NS/NC', '') THEN NULL ELSE "cama" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "cama" IN ('-', 'NS/NC', '') THEN NULL ELSE "cama" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "cama" IN ('-', 'NS/NC', '') THEN NULL ELSE "cama" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'caminar' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "caminar" IS NULL) AS n_null,
  count(*) FILTER (WHERE "caminar" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "caminar" IS NOT NULL AND "caminar" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "caminar" IN ('-', 'NS/NC', '') THEN NULL ELSE "caminar" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "caminar" IN ('-', 'NS/NC', '') THEN NULL ELSE "caminar" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "caminar" IN ('-', 'NS/NC', '') THEN NULL ELSE "caminar" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "caminar" IN ('-', 'NS/NC', '') THEN NULL ELSE "caminar" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'subir_escaleras' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "subir_escaleras" IS NULL) AS n_null,
  count(*) FILTER (WHERE "subir_escaleras" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "subir_escaleras" IS NOT NULL AND "subir_escaleras" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "subir_escaleras" IN ('-', 'NS/NC', '') THEN NULL ELSE "subir_escaleras" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "subir_escaleras" IN ('-', 'NS/NC', '') THEN NULL ELSE "subir_escaleras" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "subir_escaleras" IN ('-', 'NS/NC', '') THEN NULL ELSE "subir_escaleras" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "subir_escaleras" IN ('-', 'NS/NC', '') THEN NULL ELSE "subir_escaleras" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'disnea' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "disnea" IS NULL) AS n_null,
  count(*) FILTER (WHERE "disnea" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "disnea" IS NOT NULL AND "disnea" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "disnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "disnea" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "disnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "disnea" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "disnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "disnea" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "disnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "disnea" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'ortopnea' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "ortopnea" IS NULL) AS n_null,
  count(*) FILTER (WHERE "ortopnea" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "ortopnea" IS NOT NULL AND "ortopnea" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "ortopnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "ortopnea" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "ortopnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "ortopnea" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "ortopnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "ortopnea" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "ortopnea" IN ('-', 'NS/NC', '') THEN NULL ELSE "ortopnea" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
UNION ALL
SELECT 'esc_val_ela' AS table_name, 'insuf_resp' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE "insuf_resp" IS NULL) AS n_null,
  count(*) FILTER (WHERE "insuf_resp" IN ('-', 'NS/NC', '')) AS n_marker,
  count(*) FILTER (WHERE "insuf_resp" IS NOT NULL AND "insuf_resp" NOT IN ('-', 'NS/NC', '') AND (CASE WHEN regexp_matches(CASE WHEN "insuf_resp" IN ('-', 'NS/NC', '') THEN NULL ELSE "insuf_resp" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "insuf_resp" IN ('-', 'NS/NC', '') THEN NULL ELSE "insuf_resp" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NULL) AS n_rejected,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(CASE WHEN "insuf_resp" IN ('-', 'NS/NC', '') THEN NULL ELSE "insuf_resp" END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN "insuf_resp" IN ('-', 'NS/NC', '') THEN NULL ELSE "insuf_resp" END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END) IS NOT NULL) AS n_valid
FROM kept_esc
