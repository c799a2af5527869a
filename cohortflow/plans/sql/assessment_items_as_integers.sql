-- ALSFRS-R item text to 32-bit integers: trimmed, optional minus, digits only.
SELECT
  id,
  updated_datetime,
  CASE WHEN regexp_matches(lenguaje, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(lenguaje, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS lenguaje,
  CASE WHEN regexp_matches(salivacion, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(salivacion, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS salivacion,
  CASE WHEN regexp_matches(deglucion, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(deglucion, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS deglucion,
  CASE WHEN regexp_matches(escritura, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(escritura, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS escritura,
  CASE WHEN regexp_matches(cortar_sin_peg, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(cortar_sin_peg, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS cortar_sin_peg,
  CASE WHEN regexp_matches(cortar_con_peg, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(cortar_con_peg, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS cortar_con_peg,
  CASE WHEN regexp_matches(vestido, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(vestido, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS vestido,
  CASE WHEN regexp_matches(cama, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(cama, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS cama,
  CASE WHEN regexp_matches(caminar, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(caminar, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS caminar,
  CASE WHEN regexp_matches(subir_escaleras, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(subir_escaleras, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS subir_escaleras,
  CASE WHEN regexp_matches(disnea, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(disnea, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS disnea,
  CASE WHEN regexp_matches(ortopnea, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(ortopnea, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS ortopnea,
  CASE WHEN regexp_matches(insuficiencia_respiratoria, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(insuficiencia_respiratoria, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS insuficiencia_respiratoria
FROM esc_val_ela
