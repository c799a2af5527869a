-- Typed assessments with at least one answered item, with their raw id.
WITH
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
)
SELECT id, pid, fecha_visita, lenguaje, salivacion, deglucion, escritura, cortar_sin_peg, cortar_con_peg, vestido, cama, caminar, subir_escaleras, disnea, ortopnea, insuf_resp FROM functional
