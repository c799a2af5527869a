-- Respiratory readings flagged when the device recorded them as below its threshold.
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
p_fun_res_sao2_media AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'fun_res' AND column_name = 'sao2_media'
  ) WHERE rn = 1
),
resp3 AS (
  SELECT CASE WHEN CASE WHEN p_fun_res_pid.row_id IS NOT NULL THEN p_fun_res_pid.value ELSE r.pid END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pid.row_id IS NOT NULL THEN p_fun_res_pid.value ELSE r.pid END END AS pid, CASE WHEN regexp_matches(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_visita, CASE WHEN CASE WHEN p_fun_res_pcf.row_id IS NOT NULL THEN p_fun_res_pcf.value ELSE r.pcf END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pcf.row_id IS NOT NULL THEN p_fun_res_pcf.value ELSE r.pcf END END AS pcf, CASE WHEN CASE WHEN p_fun_res_pim.row_id IS NOT NULL THEN p_fun_res_pim.value ELSE r.pim END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pim.row_id IS NOT NULL THEN p_fun_res_pim.value ELSE r.pim END END AS pim, CASE WHEN CASE WHEN p_fun_res_sao2_media.row_id IS NOT NULL THEN p_fun_res_sao2_media.value ELSE r.sao2_media END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_sao2_media.row_id IS NOT NULL THEN p_fun_res_sao2_media.value ELSE r.sao2_media END END AS sao2_media
  FROM fun_res r
  LEFT JOIN p_fun_res_pid ON p_fun_res_pid.row_id = r.id LEFT JOIN p_fun_res_fecha_visita ON p_fun_res_fecha_visita.row_id = r.id LEFT JOIN p_fun_res_pcf ON p_fun_res_pcf.row_id = r.id LEFT JOIN p_fun_res_pim ON p_fun_res_pim.row_id = r.id LEFT JOIN p_fun_res_sao2_media ON p_fun_res_sao2_media.row_id = r.id
  WHERE r.pid IS NOT NULL AND r.fecha_visita_fun_res IS NOT NULL
)
SELECT pid, fecha_visita, pcf, pim, sao2_media, pcf = '<60' AS pcf_por_debajo_del_umbral,
  pim = '<60' AS pim_por_debajo_del_umbral, sao2_media = '<90' AS sao2_media_por_debajo_del_umbral FROM resp3
