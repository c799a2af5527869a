-- Kennedy result from the whole genetics note.
SELECT id, CASE WHEN regexp_matches(CASE WHEN estudio_genetico_otro IN ('-', 'NS/NC') THEN NULL ELSE estudio_genetico_otro END, '(?i)(^|[^\pL\p{Nd}_])(?:KENNEDY)([^\pL\p{Nd}_]|$)') AND regexp_matches(CASE WHEN estudio_genetico_otro IN ('-', 'NS/NC') THEN NULL ELSE estudio_genetico_otro END, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)') THEN 'Normal'
  WHEN regexp_matches(CASE WHEN estudio_genetico_otro IN ('-', 'NS/NC') THEN NULL ELSE estudio_genetico_otro END, '(?i)(^|[^\pL\p{Nd}_])(?:KENNEDY)([^\pL\p{Nd}_]|$)') AND regexp_matches(CASE WHEN estudio_genetico_otro IN ('-', 'NS/NC') THEN NULL ELSE estudio_genetico_otro END, '(?i)(^|[^\pL\p{Nd}_])(?:POSITIVO)([^\pL\p{Nd}_]|$)') THEN 'Alterado' END AS estudio_gen_kennedy
FROM datos_clinicos
