-- Registration sex relabelled: exactly 'Hombre' -> 'Male', 'Mujer' -> 'Female', else NULL.
SELECT id, CASE sexo WHEN 'Hombre' THEN 'Male' WHEN 'Mujer' THEN 'Female' END AS sexo
FROM pacientes
