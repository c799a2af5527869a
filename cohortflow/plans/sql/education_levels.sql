-- Education answers recoded, then kept only if one of the eight ordered levels, with the level's rank.
WITH recoded AS (
  SELECT id,
    CASE estudios
      WHEN 'No sabe leer ni escribir' THEN 'Analfabeto'
      WHEN 'Secundarios (ESO, BUP, COU, etc)' THEN 'Secundarios'
      WHEN 'FP (grado medio o superior)' THEN 'Formacion profesional'
      WHEN 'Universidad' THEN 'Universitarios'
      WHEN 'Otro' THEN 'Otros'
      ELSE estudios
    END AS e
  FROM pacientes
), levels(level, rank) AS (
  VALUES ('Otros', 1), ('Analfabeto', 2), ('Primarios incompletos', 3), ('Primarios completos', 4),
         ('Secundarios', 5), ('Formacion profesional', 6), ('Universitarios', 7), ('Doctorado', 8)
)
SELECT r.id, l.level AS estudios, l.rank AS estudios_rank
FROM recoded r LEFT JOIN levels l ON r.e = l.level
