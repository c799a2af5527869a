-- Nutrition visits with BMI imputed from weight and height where not recorded.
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
p_datos_antro_peso AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'peso'
  ) WHERE rn = 1
),
p_datos_antro_estatura AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'estatura'
  ) WHERE rn = 1
),
p_datos_antro_imc AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'imc'
  ) WHERE rn = 1
),
bmi_inputs AS (
  SELECT n.id AS id, n.updated_datetime AS updated_datetime, CASE WHEN CASE WHEN p_datos_antro_pid.row_id IS NOT NULL THEN p_datos_antro_pid.value ELSE n.pid END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_pid.row_id IS NOT NULL THEN p_datos_antro_pid.value ELSE n.pid END END AS pid, CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_visita, CASE WHEN CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END END AS peso, CASE WHEN CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END END AS estatura, CASE WHEN CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END END AS imc
  FROM datos_antro n
  LEFT JOIN p_datos_antro_pid ON p_datos_antro_pid.row_id = n.id LEFT JOIN p_datos_antro_fecha_visita ON p_datos_antro_fecha_visita.row_id = n.id LEFT JOIN p_datos_antro_peso ON p_datos_antro_peso.row_id = n.id LEFT JOIN p_datos_antro_estatura ON p_datos_antro_estatura.row_id = n.id LEFT JOIN p_datos_antro_imc ON p_datos_antro_imc.row_id = n.id
  WHERE n.pid IS NOT NULL AND n.fecha_visita_datos_antro IS NOT NULL
)
SELECT pid, fecha_visita, p AS peso, e AS estatura,
  coalesce(i, CASE WHEN e <> 0 THEN round(p / power(e / 100, 2), 2) END) AS imc
FROM (SELECT pid, fecha_visita, CASE WHEN regexp_matches(peso, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(peso, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS p, CASE WHEN regexp_matches(estatura, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(estatura, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS e, CASE WHEN regexp_matches(imc, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(imc, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS i FROM bmi_inputs)
