-- The impossible leap day 29-02-2015 replaced by 28-02-2015 in every nutrition date column.
SELECT id, updated_datetime, CASE WHEN fecha_visita_datos_antro = '29-02-2015' THEN '28-02-2015' ELSE fecha_visita_datos_antro END AS fecha_visita_datos_antro, CASE WHEN fecha_indicacion_peg = '29-02-2015' THEN '28-02-2015' ELSE fecha_indicacion_peg END AS fecha_indicacion_peg, CASE WHEN fecha_colocacion_peg = '29-02-2015' THEN '28-02-2015' ELSE fecha_colocacion_peg END AS fecha_colocacion_peg, CASE WHEN fecha_complicacion_peg = '29-02-2015' THEN '28-02-2015' ELSE fecha_complicacion_peg END AS fecha_complicacion_peg, CASE WHEN fecha_suplementacion_nutricional = '29-02-2015' THEN '28-02-2015' ELSE fecha_suplementacion_nutricional END AS fecha_suplementacion_nutricional, CASE WHEN fecha_inicio_suplementacion_nutricional_entera = '29-02-2015' THEN '28-02-2015' ELSE fecha_inicio_suplementacion_nutricional_entera END AS fecha_inicio_suplementacion_nutricional_entera FROM datos_antro
