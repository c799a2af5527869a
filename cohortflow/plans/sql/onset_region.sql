-- Region where weakness began: the first rule any onset part meets.
WITH parts AS (
WITH t AS (SELECT id, CASE WHEN distribucion_al_inicio IN ('-', 'NS/NC') THEN NULL ELSE distribucion_al_inicio END AS x FROM datos_clinicos),
s AS (
  SELECT id, x,
    regexp_extract(x, '^([^@]*)(@([^@]*)(@(.*))?)?$', 1, 's') AS a,
    CASE WHEN strpos(x, '@') > 0 THEN regexp_extract(x, '^([^@]*)(@([^@]*)(@(.*))?)?$', 3, 's') END AS b,
    CASE WHEN strpos(substr(x, strpos(x, '@') + 1), '@') > 0 AND strpos(x, '@') > 0 THEN regexp_extract(x, '^([^@]*)(@([^@]*)(@(.*))?)?$', 5, 's') END AS c
  FROM t
)
SELECT id, CASE WHEN x IS NOT NULL THEN a END AS part_1, b AS part_2, c AS part_3,
  CAST((x IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT AS INTEGER) AS n_parts
FROM s
)
SELECT id, CASE
  WHEN (part_1 IN ('MMSS', 'EESS') OR part_2 IN ('MMSS', 'EESS') OR part_3 IN ('MMSS', 'EESS')) THEN 'MMSS'
  WHEN (part_1 IN ('MMII', 'EEII') OR part_2 IN ('MMII', 'EEII') OR part_3 IN ('MMII', 'EEII')) THEN 'MMII'
  WHEN (part_1 IN ('AMBAS', 'MMSS Y MMII', 'AMBAS IZQUIERDA') OR part_2 IN ('AMBAS', 'MMSS Y MMII', 'AMBAS IZQUIERDA') OR part_3 IN ('AMBAS', 'MMSS Y MMII', 'AMBAS IZQUIERDA')) OR (regexp_matches(part_1, 'GENERALIZAD[OA]') OR regexp_matches(part_2, 'GENERALIZAD[OA]') OR regexp_matches(part_3, 'GENERALIZAD[OA]')) THEN 'MMSS+MMII'
  WHEN (part_1 IN ('BULBAR') OR part_2 IN ('BULBAR') OR part_3 IN ('BULBAR')) THEN 'Bulbar'
  WHEN (regexp_matches(part_1, 'RESPIRATORI[OA]') OR regexp_matches(part_2, 'RESPIRATORI[OA]') OR regexp_matches(part_3, 'RESPIRATORI[OA]')) THEN 'Respiratoria'
END AS patron_debilidad_inicial
FROM parts
