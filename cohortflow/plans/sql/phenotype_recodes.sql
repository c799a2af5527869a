-- Phenotype labels replaced by exact lookup only.
SELECT id, CASE fenotipo_al_diagnostico WHEN 'Atrofia Muscular Progresiva (AMP)' THEN 'AMP' WHEN 'Esclerosis Lateral Primaria (ELP)' THEN 'ELP' WHEN 'Parálisis bulbar progresiva' THEN 'PBP' WHEN 'Flail arm' THEN 'Flail-Arm' WHEN 'Flail leg' THEN 'Flail-Leg' WHEN 'Hemipléjica (Mills)' THEN 'Hemiplejica' WHEN 'Monomiélica' THEN 'Monomielica' WHEN 'Pseudopolineurítica' THEN 'Pseudopolineuritica' ELSE fenotipo_al_diagnostico END AS fenotipo_al_diagnostico, CASE fenotipo_al_exitus WHEN 'Atrofia Muscular Progresiva (AMP)' THEN 'AMP' WHEN 'Esclerosis Lateral Primaria (ELP)' THEN 'ELP' WHEN 'Parálisis bulbar progresiva' THEN 'PBP' WHEN 'Flail arm' THEN 'Flail-Arm' WHEN 'Flail leg' THEN 'Flail-Leg' WHEN 'Hemipléjica (Mills)' THEN 'Hemiplejica' WHEN 'Monomiélica' THEN 'Monomielica' WHEN 'Pseudopolineurítica' THEN 'Pseudopolineuritica' ELSE fenotipo_al_exitus END AS fenotipo_al_exitus FROM datos_clinicos
