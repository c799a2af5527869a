-- Dysphagia answers recoded onto No, Solidos, Liquidos, Mixta.
SELECT id, updated_datetime, CASE WHEN CASE disfagia WHEN 'Sí sólidos' THEN 'Solidos' WHEN 'Sí líquidos' THEN 'Liquidos' WHEN 'Sí líquidos y sólidos' THEN 'Mixta' ELSE disfagia END IN ('No', 'Solidos', 'Liquidos', 'Mixta') THEN CASE disfagia WHEN 'Sí sólidos' THEN 'Solidos' WHEN 'Sí líquidos' THEN 'Liquidos' WHEN 'Sí líquidos y sólidos' THEN 'Mixta' ELSE disfagia END END AS disfagia FROM datos_antro
