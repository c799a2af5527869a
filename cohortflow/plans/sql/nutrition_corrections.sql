-- Keyed corrections applied to the nutrition export (latest correction per cell wins).
WITH
p_datos_antro_fecha_visita AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_visita'
  ) WHERE rn = 1
),
p_datos_antro_fecha_indicacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_indicacion_peg'
  ) WHERE rn = 1
),
p_datos_antro_fecha_complicacion_peg AS (
  SELECT row_id, value FROM (
    SELECT row_id, value, row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, patch_id DESC) AS rn
    FROM patches WHERE table_name = 'datos_antro' AND column_name = 'fecha_complicacion_peg'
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
)
SELECT n.id, n.updated_datetime, CASE WHEN p_datos_antro_fecha_visita.row_id IS NOT NULL THEN p_datos_antro_fecha_visita.value ELSE n.fecha_visita_datos_antro END AS fecha_visita, CASE WHEN p_datos_antro_fecha_indicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_indicacion_peg.value ELSE n.fecha_indicacion_peg END AS fecha_indicacion_peg, CASE WHEN p_datos_antro_fecha_complicacion_peg.row_id IS NOT NULL THEN p_datos_antro_fecha_complicacion_peg.value ELSE n.fecha_complicacion_peg END AS fecha_complicacion_peg, CASE WHEN p_datos_antro_peso.row_id IS NOT NULL THEN p_datos_antro_peso.value ELSE n.peso END AS peso, CASE WHEN p_datos_antro_estatura.row_id IS NOT NULL THEN p_datos_antro_estatura.value ELSE n.estatura END AS estatura, CASE WHEN p_datos_antro_imc.row_id IS NOT NULL THEN p_datos_antro_imc.value ELSE n.imc_actual END AS imc
FROM datos_antro n LEFT JOIN p_datos_antro_fecha_visita ON p_datos_antro_fecha_visita.row_id = n.id LEFT JOIN p_datos_antro_fecha_indicacion_peg ON p_datos_antro_fecha_indicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_fecha_complicacion_peg ON p_datos_antro_fecha_complicacion_peg.row_id = n.id LEFT JOIN p_datos_antro_peso ON p_datos_antro_peso.row_id = n.id LEFT JOIN p_datos_antro_estatura ON p_datos_antro_estatura.row_id = n.id LEFT JOIN p_datos_antro_imc ON p_datos_antro_imc.row_id = n.id
