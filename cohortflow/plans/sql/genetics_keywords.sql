-- Whole-word gene and result keywords, ignoring case, in the genetics notes.
SELECT id, regexp_matches(estudio_genetico_otro, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AS has_atxn2, regexp_matches(estudio_genetico_otro, '(?i)(^|[^\pL\p{Nd}_])(?:KENNEDY)([^\pL\p{Nd}_]|$)') AS has_kennedy, regexp_matches(estudio_genetico_otro, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)') AS has_normal,
  regexp_matches(estudio_genetico_otro, '(?i)(^|[^\pL\p{Nd}_])(?:INTERMEDI[AO]?)([^\pL\p{Nd}_]|$)') AS has_intermediate, regexp_matches(estudio_genetico_otro, '(?i)(^|[^\pL\p{Nd}_])(?:POSITIVO)([^\pL\p{Nd}_]|$)') AS has_positive
FROM datos_clinicos
