-- Lenient day-month-year parsing of the stored nutrition dates.
SELECT id, updated_datetime,
  CASE WHEN regexp_matches(fecha_visita_datos_antro, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(fecha_visita_datos_antro, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(fecha_visita_datos_antro, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(fecha_visita_datos_antro, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(fecha_visita_datos_antro, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_visita_datos_antro,
  CASE WHEN regexp_matches(fecha_indicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(fecha_indicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(fecha_indicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(fecha_indicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(fecha_indicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_indicacion_peg,
  CASE WHEN regexp_matches(fecha_colocacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(fecha_colocacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(fecha_colocacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(fecha_colocacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(fecha_colocacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_colocacion_peg,
  CASE WHEN regexp_matches(fecha_complicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(fecha_complicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(fecha_complicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(fecha_complicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(fecha_complicacion_peg, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_complicacion_peg,
  CASE WHEN regexp_matches(fecha_suplementacion_nutricional, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(fecha_suplementacion_nutricional, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(fecha_suplementacion_nutricional, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(fecha_suplementacion_nutricional, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(fecha_suplementacion_nutricional, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_suplementacion_nutricional,
  CASE WHEN regexp_matches(fecha_inicio_suplementacion_nutricional_entera, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(fecha_inicio_suplementacion_nutricional_entera, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(fecha_inicio_suplementacion_nutricional_entera, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(fecha_inicio_suplementacion_nutricional_entera, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(fecha_inicio_suplementacion_nutricional_entera, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_inicio_suplementacion_nutricional_entera
FROM datos_antro
