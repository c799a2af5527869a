-- ALSFRS-R subscores and total per assessment, cutting item chosen by PEG carrier status.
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
p_datos_antro_indicacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'indicacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_portador_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'portador_peg'
  ) WHERE rn = 1
),
nutrition AS (
  SELECT n.id AS id, n.updated_datetime AS updated_datetime, CASE WHEN CASE WHEN p_datos_antro_pid.row_id IS NOT NULL THEN p_datos_antro_pid.value ELSE n.pid END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_pid.row_id IS NOT NULL THEN p_datos_antro_pid.value ELSE n.pid END END AS pid, CASE WHEN regexp_matches(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END = '29-02-2015' THEN '28-02-2015' ELSE CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END END END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_visita, CASE WHEN CASE WHEN p_datos_antro_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_indicacion_peg.value ELSE n.indicacion_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_indicacion_peg.value ELSE n.indicacion_peg END END AS indicacion_peg, CASE WHEN CASE WHEN p_datos_antro_portador_peg.row_id IS NOT NULL THEN p_datos_antro_portador_peg.value ELSE n.portador_peg END IN ('-', 'NS/NC') THEN NULL ELSE CASE WHEN p_datos_antro_portador_peg.row_id IS NOT NULL THEN p_datos_antro_portador_peg.value ELSE n.portador_peg END END AS portador_peg
  FROM datos_antro n
  LEFT JOIN p_datos_antro_pid ON p_datos_antro_pid.row_id = n.id LEFT JOIN p_datos_antro_fecha_visita ON p_datos_antro_fecha_visita.row_id = n.id LEFT JOIN p_datos_antro_indicacion_peg ON p_datos_antro_indicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_portador_peg ON p_datos_antro_portador_peg.row_id = n.id
  WHERE n.pid IS NOT NULL AND n.fecha_visita_datos_antro IS NOT NULL
),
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
respiratory AS (
  SELECT CASE WHEN CASE WHEN p_fun_res_pid.row_id IS NOT NULL THEN p_fun_res_pid.value ELSE r.pid END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE WHEN p_fun_res_pid.row_id IS NOT NULL THEN p_fun_res_pid.value ELSE r.pid END END AS pid, CASE WHEN regexp_matches(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN p_fun_res_fecha_visita.row_id IS NOT NULL THEN p_fun_res_fecha_visita.value ELSE r.fecha_visita_fun_res END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_visita
  FROM fun_res r
  LEFT JOIN p_fun_res_pid ON p_fun_res_pid.row_id = r.id LEFT JOIN p_fun_res_fecha_visita ON p_fun_res_fecha_visita.row_id = r.id
  WHERE r.pid IS NOT NULL AND r.fecha_visita_fun_res IS NOT NULL
),
functional AS (
  SELECT * FROM (
    SELECT id, updated_datetime, CASE WHEN pid IN ('-', 'NS/NC') THEN NULL ELSE pid END AS pid, CASE WHEN regexp_matches(CASE WHEN fecha_visita_esc_val_ela IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_esc_val_ela END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN fecha_visita_esc_val_ela IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_esc_val_ela END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN fecha_visita_esc_val_ela IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_esc_val_ela END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_visita_esc_val_ela IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_esc_val_ela END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_visita_esc_val_ela IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_esc_val_ela END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_visita,
    CASE WHEN regexp_matches(CASE WHEN lenguaje IN ('-', 'NS/NC') THEN NULL ELSE lenguaje END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN lenguaje IN ('-', 'NS/NC') THEN NULL ELSE lenguaje END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS lenguaje,
    CASE WHEN regexp_matches(CASE WHEN salivacion IN ('-', 'NS/NC') THEN NULL ELSE salivacion END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN salivacion IN ('-', 'NS/NC') THEN NULL ELSE salivacion END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS salivacion,
    CASE WHEN regexp_matches(CASE WHEN deglucion IN ('-', 'NS/NC') THEN NULL ELSE deglucion END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN deglucion IN ('-', 'NS/NC') THEN NULL ELSE deglucion END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS deglucion,
    CASE WHEN regexp_matches(CASE WHEN escritura IN ('-', 'NS/NC') THEN NULL ELSE escritura END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN escritura IN ('-', 'NS/NC') THEN NULL ELSE escritura END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS escritura,
    CASE WHEN regexp_matches(CASE WHEN cortar_sin_peg IN ('-', 'NS/NC') THEN NULL ELSE cortar_sin_peg END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN cortar_sin_peg IN ('-', 'NS/NC') THEN NULL ELSE cortar_sin_peg END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS cortar_sin_peg,
    CASE WHEN regexp_matches(CASE WHEN cortar_con_peg IN ('-', 'NS/NC') THEN NULL ELSE cortar_con_peg END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN cortar_con_peg IN ('-', 'NS/NC') THEN NULL ELSE cortar_con_peg END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS cortar_con_peg,
    CASE WHEN regexp_matches(CASE WHEN vestido IN ('-', 'NS/NC') THEN NULL ELSE vestido END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN vestido IN ('-', 'NS/NC') THEN NULL ELSE vestido END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS vestido,
    CASE WHEN regexp_matches(CASE WHEN cama IN ('-', 'NS/NC') THEN NULL ELSE cama END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN cama IN ('-', 'NS/NC') THEN NULL ELSE cama END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS cama,
    CASE WHEN regexp_matches(CASE WHEN caminar IN ('-', 'NS/NC') THEN NULL ELSE caminar END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN caminar IN ('-', 'NS/NC') THEN NULL ELSE caminar END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS caminar,
    CASE WHEN regexp_matches(CASE WHEN subir_escaleras IN ('-', 'NS/NC') THEN NULL ELSE subir_escaleras END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN subir_escaleras IN ('-', 'NS/NC') THEN NULL ELSE subir_escaleras END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS subir_escaleras,
    CASE WHEN regexp_matches(CASE WHEN disnea IN ('-', 'NS/NC') THEN NULL ELSE disnea END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN disnea IN ('-', 'NS/NC') THEN NULL ELSE disnea END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS disnea,
    CASE WHEN regexp_matches(CASE WHEN ortopnea IN ('-', 'NS/NC') THEN NULL ELSE ortopnea END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN ortopnea IN ('-', 'NS/NC') THEN NULL ELSE ortopnea END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS ortopnea,
    CASE WHEN regexp_matches(CASE WHEN insuficiencia_respiratoria IN ('-', 'NS/NC') THEN NULL ELSE insuficiencia_respiratoria END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN insuficiencia_respiratoria IN ('-', 'NS/NC') THEN NULL ELSE insuficiencia_respiratoria END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS insuf_resp,
    CASE WHEN kings IN ('-', 'NS/NC') THEN NULL ELSE kings END AS kings_r
    FROM esc_val_ela
    WHERE pid IS NOT NULL AND fecha_visita_esc_val_ela IS NOT NULL
  ) WHERE NOT (lenguaje IS NULL AND salivacion IS NULL AND deglucion IS NULL AND escritura IS NULL AND cortar_sin_peg IS NULL AND cortar_con_peg IS NULL AND vestido IS NULL AND cama IS NULL AND caminar IS NULL AND subir_escaleras IS NULL AND disnea IS NULL AND ortopnea IS NULL AND insuf_resp IS NULL)
),
timeline AS (
  SELECT DISTINCT pid, fecha_visita FROM (
    SELECT pid, fecha_visita FROM functional
    UNION ALL SELECT pid, fecha_visita FROM respiratory
    UNION ALL SELECT pid, fecha_visita FROM nutrition
  )
),
assessed AS (
  SELECT * FROM (
    SELECT id, pid, fecha_visita, kind, lenguaje, salivacion, deglucion, escritura, cortar_sin_peg, cortar_con_peg, vestido, cama, caminar, subir_escaleras, disnea, ortopnea, insuf_resp,
      last_value(ind IGNORE NULLS) OVER w AS indicacion_peg,
      last_value(por IGNORE NULLS) OVER w AS portador_peg
    FROM (
      SELECT id, pid, fecha_visita, updated_datetime, 1 AS kind, lenguaje, salivacion, deglucion, escritura, cortar_sin_peg, cortar_con_peg, vestido, cama, caminar, subir_escaleras, disnea, ortopnea, insuf_resp, CAST(NULL AS BOOLEAN) AS ind, CAST(NULL AS BOOLEAN) AS por FROM functional
      UNION ALL
      SELECT id, pid, fecha_visita, updated_datetime, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, CASE indicacion_peg WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END, CASE portador_peg WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END FROM nutrition
    )
    WINDOW w AS (PARTITION BY pid ORDER BY fecha_visita ASC NULLS LAST, kind, id, updated_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) WHERE kind = 1
)
SELECT id, lenguaje + salivacion + deglucion AS alsfrs_bulbar, CASE portador_peg WHEN TRUE THEN escritura + vestido + cortar_con_peg WHEN FALSE THEN escritura + vestido + cortar_sin_peg END AS alsfrs_fmotor, cama + caminar + subir_escaleras AS alsfrs_gmotor, disnea + ortopnea + insuf_resp AS alsfrs_resp,
  (lenguaje + salivacion + deglucion) + (CASE portador_peg WHEN TRUE THEN escritura + vestido + cortar_con_peg WHEN FALSE THEN escritura + vestido + cortar_sin_peg END) + (cama + caminar + subir_escaleras) + (disnea + ortopnea + insuf_resp) AS alsfrs_total
FROM assessed
