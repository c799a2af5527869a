-- Yes/no text (exactly 'Sí' / 'No') and check-box text (exactly 'TRUE' / 'FALSE') to booleans.
SELECT
  id,
  updated_datetime,
  CASE indicacion_peg WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS indicacion_peg,
  CASE portador_peg WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS portador_peg,
  CASE espesante WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS espesante,
  CASE motivo_indicacion_disfagia WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS motivo_indicacion_disfagia
FROM datos_antro
