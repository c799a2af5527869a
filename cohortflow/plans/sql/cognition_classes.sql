-- Cognitive study results recoded onto the seven classes.
SELECT id, CASE WHEN CASE estudio_cognitivo WHEN 'Deterioro Cognitivo Leve cognitivo (DCL cognitivo)' THEN 'DCL-Cognitivo' WHEN 'Deterioro Cognitivo Leve conductual (DCL conductual)' THEN 'DCL-Conductual' WHEN 'Deterioro Cognitivo Leve mixto (DCL mixto)' THEN 'DCL-Mixto' WHEN 'Demencia frontotemporal' THEN 'DFT' WHEN 'Demencia tipo alzheimer' THEN 'DTA' ELSE estudio_cognitivo END IN ('Otros', 'Normal', 'DCL-Cognitivo', 'DCL-Conductual', 'DCL-Mixto', 'DTA', 'DFT') THEN CASE estudio_cognitivo WHEN 'Deterioro Cognitivo Leve cognitivo (DCL cognitivo)' THEN 'DCL-Cognitivo' WHEN 'Deterioro Cognitivo Leve conductual (DCL conductual)' THEN 'DCL-Conductual' WHEN 'Deterioro Cognitivo Leve mixto (DCL mixto)' THEN 'DCL-Mixto' WHEN 'Demencia frontotemporal' THEN 'DFT' WHEN 'Demencia tipo alzheimer' THEN 'DTA' ELSE estudio_cognitivo END END AS resultado_estudio_cognitivo FROM datos_clinicos
