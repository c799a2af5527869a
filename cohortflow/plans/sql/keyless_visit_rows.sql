-- Raw visit rows with a stored NULL pid or visit date, from the three visit tables.
SELECT 'esc_val_ela' AS source_table, id, pid, fecha_visita_esc_val_ela AS fecha_visita_raw,
  concat_ws(',', CASE WHEN pid IS NULL THEN 'pid' END, CASE WHEN fecha_visita_esc_val_ela IS NULL THEN 'fecha_visita' END) AS missing
FROM esc_val_ela WHERE pid IS NULL OR fecha_visita_esc_val_ela IS NULL
UNION ALL
SELECT 'fun_res', id, pid, fecha_visita_fun_res,
  concat_ws(',', CASE WHEN pid IS NULL THEN 'pid' END, CASE WHEN fecha_visita_fun_res IS NULL THEN 'fecha_visita' END)
FROM fun_res WHERE pid IS NULL OR fecha_visita_fun_res IS NULL
UNION ALL
SELECT 'datos_antro', id, pid, fecha_visita_datos_antro,
  concat_ws(',', CASE WHEN pid IS NULL THEN 'pid' END, CASE WHEN fecha_visita_datos_antro IS NULL THEN 'fecha_visita' END)
FROM datos_antro WHERE pid IS NULL OR fecha_visita_datos_antro IS NULL
