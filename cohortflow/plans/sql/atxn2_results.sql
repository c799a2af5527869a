-- ATXN2 result: both words in one '@' part of the genetics note.
WITH parts AS (
  SELECT id, x,
    CASE WHEN x IS NOT NULL THEN regexp_extract(x, '^([^@]*)(@([^@]*)(@(.*))?)?$', 1, 's') END AS part_1,
    CASE WHEN strpos(x, '@') > 0 THEN regexp_extract(x, '^([^@]*)(@([^@]*)(@(.*))?)?$', 3, 's') END AS part_2,
    CASE WHEN strpos(x, '@') > 0 AND strpos(substr(x, strpos(x, '@') + 1), '@') > 0 THEN regexp_extract(x, '^([^@]*)(@([^@]*)(@(.*))?)?$', 5, 's') END AS part_3
  FROM (SELECT id, CASE WHEN estudio_genetico_otro IN ('-', 'NS/NC') THEN NULL ELSE estudio_genetico_otro END AS x FROM datos_clinicos)
)
SELECT id, CASE WHEN ((regexp_matches(part_1, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(part_1, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(part_2, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(part_2, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(part_3, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(part_3, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)'))) THEN 'Normal' WHEN ((regexp_matches(part_1, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(part_1, '(?i)(^|[^\pL\p{Nd}_])(?:INTERMEDI[AO]?)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(part_2, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(part_2, '(?i)(^|[^\pL\p{Nd}_])(?:INTERMEDI[AO]?)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(part_3, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(part_3, '(?i)(^|[^\pL\p{Nd}_])(?:INTERMEDI[AO]?)([^\pL\p{Nd}_]|$)'))) THEN 'Alterado' END AS estudio_gen_atxn2
FROM parts
