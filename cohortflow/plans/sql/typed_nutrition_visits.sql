-- Corrected, typed nutrition visits with BMI imputed from weight and height where not recorded.
WITH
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
typed AS (
  SELECT CASE WHEN CASE WHEN p_datos_antro_pid.row_id IS NOT NULL THEN p_datos_antro_pid.value ELSE n.pid END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_pid.row_id IS NOT NULL THEN p_datos_antro_pid.value ELSE n.pid END END AS "pid", CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS "fecha_visita", CASE WHEN regexp_matches(CASE WHEN CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS "estatura", CASE WHEN regexp_matches(CASE WHEN CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS "peso", CASE WHEN regexp_matches(CASE WHEN CASE WHEN p_datos_antro_peso_premorbido.row_id IS NOT NULL THEN p_datos_antro_peso_premorbido.value ELSE n.peso_premorbido END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_peso_premorbido.row_id IS NOT NULL THEN p_datos_antro_peso_premorbido.value ELSE n.peso_premorbido END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN CASE WHEN p_datos_antro_peso_premorbido.row_id IS NOT NULL THEN p_datos_antro_peso_premorbido.value ELSE n.peso_premorbido END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_peso_premorbido.row_id IS NOT NULL THEN p_datos_antro_peso_premorbido.value ELSE n.peso_premorbido END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS "peso_premorbido", CASE WHEN regexp_matches(CASE WHEN CASE WHEN p_datos_antro_peso_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_peso_colocacion_peg.value ELSE n.peso_colocacion_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_peso_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_peso_colocacion_peg.value ELSE n.peso_colocacion_peg END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN CASE WHEN p_datos_antro_peso_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_peso_colocacion_peg.value ELSE n.peso_colocacion_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_peso_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_peso_colocacion_peg.value ELSE n.peso_colocacion_peg END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS "peso_colocacion_peg", CASE WHEN regexp_matches(CASE WHEN CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END END, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS "imc", CASE CASE WHEN CASE WHEN p_datos_antro_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_indicacion_peg.value ELSE n.indicacion_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_indicacion_peg.value ELSE n.indicacion_peg END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "indicacion_peg", CASE CASE WHEN CASE WHEN p_datos_antro_motivo_indicacion_disfagia.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_disfagia.value ELSE n.motivo_indicacion_disfagia END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_motivo_indicacion_disfagia.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_disfagia.value ELSE n.motivo_indicacion_disfagia END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS "motivo_indicacion_disfagia", CASE CASE WHEN CASE WHEN p_datos_antro_motivo_indicacion_perdida_peso.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_perdida_peso.value ELSE n.motivo_indicacion_perdida_peso END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_motivo_indicacion_perdida_peso.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_perdida_peso.value ELSE n.motivo_indicacion_perdida_peso END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS "motivo_indicacion_perdida_peso", CASE CASE WHEN CASE WHEN p_datos_antro_motivo_indicacion_insuf_respiratoria.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_insuf_respiratoria.value ELSE n.motivo_indicacion_insuf_respiratoria END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_motivo_indicacion_insuf_respiratoria.row_id IS NOT NULL THEN p_datos_antro_motivo_indicacion_insuf_respiratoria.value ELSE n.motivo_indicacion_insuf_respiratoria END END WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS "motivo_indicacion_insuf_respiratoria", CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS "fecha_indicacion_peg", CASE CASE WHEN CASE WHEN p_datos_antro_portador_peg.row_id IS NOT NULL THEN p_datos_antro_portador_peg.value ELSE n.portador_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_portador_peg.row_id IS NOT NULL THEN p_datos_antro_portador_peg.value ELSE n.portador_peg END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "portador_peg", CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_colocacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_colocacion_peg.value ELSE n.fecha_colocacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS "fecha_colocacion_peg", CASE CASE WHEN CASE WHEN p_datos_antro_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_complicacion_peg.value ELSE n.complicacion_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_complicacion_peg.value ELSE n.complicacion_peg END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "complicacion_peg", CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS "fecha_complicacion_peg", CASE WHEN CASE CASE WHEN CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END END WHEN 'HidratacionMeditacion' THEN 'Hidratacion + Medicacion' WHEN 'HidratacionMedicaciónNutricionParcial' THEN 'Hidratacion + Medicacion + Nutricion parcial' WHEN 'NutricionCompleta' THEN 'Nutricion completa' ELSE CASE WHEN CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END END END IN ('Hidratacion', 'Hidratacion + Medicacion', 'Hidratacion + Medicacion + Nutricion parcial', 'Nutricion completa') THEN CASE CASE WHEN CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END END WHEN 'HidratacionMeditacion' THEN 'Hidratacion + Medicacion' WHEN 'HidratacionMedicaciónNutricionParcial' THEN 'Hidratacion + Medicacion + Nutricion parcial' WHEN 'NutricionCompleta' THEN 'Nutricion completa' ELSE CASE WHEN CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_uso_peg.row_id IS NOT NULL THEN p_datos_antro_uso_peg.value ELSE n.uso_peg END END END END AS "uso_peg", CASE CASE WHEN CASE WHEN p_datos_antro_retirada_peg.row_id IS NOT NULL THEN p_datos_antro_retirada_peg.value ELSE n.retirada END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_retirada_peg.row_id IS NOT NULL THEN p_datos_antro_retirada_peg.value ELSE n.retirada END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "retirada_peg", CASE CASE WHEN CASE WHEN p_datos_antro_espesante.row_id IS NOT NULL THEN p_datos_antro_espesante.value ELSE n.espesante END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_espesante.row_id IS NOT NULL THEN p_datos_antro_espesante.value ELSE n.espesante END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "espesante", CASE WHEN CASE CASE WHEN CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END END WHEN 'Sí sólidos' THEN 'Solidos' WHEN 'Sí líquidos' THEN 'Liquidos' WHEN 'Sí líquidos y sólidos' THEN 'Mixta' ELSE CASE WHEN CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END END END IN ('No', 'Solidos', 'Liquidos', 'Mixta') THEN CASE CASE WHEN CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END END WHEN 'Sí sólidos' THEN 'Solidos' WHEN 'Sí líquidos' THEN 'Liquidos' WHEN 'Sí líquidos y sólidos' THEN 'Mixta' ELSE CASE WHEN CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_disfagia.row_id IS NOT NULL THEN p_datos_antro_disfagia.value ELSE n.disfagia END END END END AS "disfagia", CASE CASE WHEN CASE WHEN p_datos_antro_supl_oral.row_id IS NOT NULL THEN p_datos_antro_supl_oral.value ELSE n.suplementacion_nutricional_oral END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_supl_oral.row_id IS NOT NULL THEN p_datos_antro_supl_oral.value ELSE n.suplementacion_nutricional_oral END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "supl_oral", CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_oral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_oral.value ELSE n.fecha_suplementacion_nutricional END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS "fecha_inicio_supl_oral", CASE CASE WHEN CASE WHEN p_datos_antro_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_supl_enteral.value ELSE n.suplementacion_nutricional_entera END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_supl_enteral.value ELSE n.suplementacion_nutricional_entera END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "supl_enteral", CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_inicio_supl_enteral.row_id IS NOT NULL THEN p_datos_antro_fecha_inicio_supl_enteral.value ELSE n.fecha_inicio_suplementacion_nutricional_entera END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS "fecha_inicio_supl_enteral", CASE CASE WHEN CASE WHEN p_datos_antro_estreñimiento.row_id IS NOT NULL THEN p_datos_antro_estreñimiento.value ELSE n.restrenimiento END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_estreñimiento.row_id IS NOT NULL THEN p_datos_antro_estreñimiento.value ELSE n.restrenimiento END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "estreñimiento", CASE CASE WHEN CASE WHEN p_datos_antro_laxante.row_id IS NOT NULL THEN p_datos_antro_laxante.value ELSE n.laxante END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_laxante.row_id IS NOT NULL THEN p_datos_antro_laxante.value ELSE n.laxante END END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS "laxante"
  FROM datos_antro n
  LEFT JOIN p_datos_antro_pid ON p_datos_antro_pid.row_id = n.id LEFT JOIN p_datos_antro_fecha_visita ON p_datos_antro_fecha_visita.row_id = n.id LEFT JOIN p_datos_antro_estatura ON p_datos_antro_estatura.row_id = n.id LEFT JOIN p_datos_antro_peso ON p_datos_antro_peso.row_id = n.id LEFT JOIN p_datos_antro_peso_premorbido ON p_datos_antro_peso_premorbido.row_id = n.id LEFT JOIN p_datos_antro_peso_colocacion_peg ON p_datos_antro_peso_colocacion_peg.row_id = n.id LEFT JOIN p_datos_antro_imc ON p_datos_antro_imc.row_id = n.id LEFT JOIN p_datos_antro_indicacion_peg ON p_datos_antro_indicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_motivo_indicacion_disfagia ON p_datos_antro_motivo_indicacion_disfagia.row_id = n.id LEFT JOIN p_datos_antro_motivo_indicacion_perdida_peso ON p_datos_antro_motivo_indicacion_perdida_peso.row_id = n.id LEFT JOIN p_datos_antro_motivo_indicacion_insuf_respiratoria ON p_datos_antro_motivo_indicacion_insuf_respiratoria.row_id = n.id LEFT JOIN p_datos_antro_fecha_indicacion_peg ON p_datos_antro_fecha_indicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_portador_peg ON p_datos_antro_portador_peg.row_id = n.id LEFT JOIN p_datos_antro_fecha_colocacion_peg ON p_datos_antro_fecha_colocacion_peg.row_id = n.id LEFT JOIN p_datos_antro_complicacion_peg ON p_datos_antro_complicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_fecha_complicacion_peg ON p_datos_antro_fecha_complicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_uso_peg ON p_datos_antro_uso_peg.row_id = n.id LEFT JOIN p_datos_antro_retirada_peg ON p_datos_antro_retirada_peg.row_id = n.id LEFT JOIN p_datos_antro_espesante ON p_datos_antro_espesante.row_id = n.id LEFT JOIN p_datos_antro_disfagia ON p_datos_antro_disfagia.row_id = n.id LEFT JOIN p_datos_antro_supl_oral ON p_datos_antro_supl_oral.row_id = n.id LEFT JOIN p_datos_antro_fecha_inicio_supl_oral ON p_datos_antro_fecha_inicio_supl_oral.row_id = n.id LEFT JOIN p_datos_antro_supl_enteral ON p_datos_antro_supl_enteral.row_id = n.id LEFT JOIN p_datos_antro_fecha_inicio_supl_enteral ON p_datos_antro_fecha_inicio_supl_enteral.row_id = n.id LEFT JOIN p_datos_antro_estreñimiento ON p_datos_antro_estreñimiento.row_id = n.id LEFT JOIN p_datos_antro_laxante ON p_datos_antro_laxante.row_id = n.id
  WHERE n.pid IS NOT NULL AND n.fecha_visita_datos_antro IS NOT NULL
)
SELECT "pid", "fecha_visita", "estatura", "peso", "peso_premorbido", "peso_colocacion_peg", coalesce(imc, CASE WHEN estatura <> 0 THEN round(peso / power(estatura / 100, 2), 2) END) AS imc, "indicacion_peg", "motivo_indicacion_disfagia", "motivo_indicacion_perdida_peso", "motivo_indicacion_insuf_respiratoria", "fecha_indicacion_peg", "portador_peg", "fecha_colocacion_peg", "complicacion_peg", "fecha_complicacion_peg", "uso_peg", "retirada_peg", "espesante", "disfagia", "supl_oral", "fecha_inicio_supl_oral", "supl_enteral", "fecha_inicio_supl_enteral", "estreñimiento", "laxante"
FROM typed
