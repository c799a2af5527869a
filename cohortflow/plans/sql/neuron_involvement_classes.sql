-- Initial motor neuron involvement: the first rule any onset part meets.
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
  WHEN (part_1 IN ('BMN') OR part_2 IN ('BMN') OR part_3 IN ('BMN')) THEN 'MNS+MNI'
  WHEN (part_1 IN ('UMN->BMN', 'UMN') OR part_2 IN ('UMN->BMN', 'UMN') OR part_3 IN ('UMN->BMN', 'UMN')) THEN 'MNS'
  WHEN (part_1 IN ('LMN') OR part_2 IN ('LMN') OR part_3 IN ('LMN')) THEN 'MNI'
END AS afectacion_motoneurona_inicial
FROM parts
