-- Typed diagnostic records with onset and gene classes, excluded patients removed.
WITH
base AS (
  SELECT c.*, CASE WHEN c.distribucion_al_inicio IN ('-', 'NS/NC') THEN NULL ELSE c.distribucion_al_inicio END AS dist, CASE WHEN c.estudio_genetico_otro IN ('-', 'NS/NC') THEN NULL ELSE c.estudio_genetico_otro END AS gen
  FROM datos_clinicos c
  WHERE NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.pid = CASE WHEN c.pid IN ('-', 'NS/NC') THEN NULL ELSE c.pid END)
),
split AS (
  SELECT *, CASE WHEN dist IS NOT NULL THEN regexp_extract(dist, '^([^@]*)(@([^@]*)(@(.*))?)?$', 1, 's') END AS o1, CASE WHEN strpos(dist, '@') > 0 THEN regexp_extract(dist, '^([^@]*)(@([^@]*)(@(.*))?)?$', 3, 's') END AS o2, CASE WHEN strpos(dist, '@') > 0 AND strpos(substr(dist, strpos(dist, '@') + 1), '@') > 0 THEN regexp_extract(dist, '^([^@]*)(@([^@]*)(@(.*))?)?$', 5, 's') END AS o3, CASE WHEN gen IS NOT NULL THEN regexp_extract(gen, '^([^@]*)(@([^@]*)(@(.*))?)?$', 1, 's') END AS g1, CASE WHEN strpos(gen, '@') > 0 THEN regexp_extract(gen, '^([^@]*)(@([^@]*)(@(.*))?)?$', 3, 's') END AS g2, CASE WHEN strpos(gen, '@') > 0 AND strpos(substr(gen, strpos(gen, '@') + 1), '@') > 0 THEN regexp_extract(gen, '^([^@]*)(@([^@]*)(@(.*))?)?$', 5, 's') END AS g3 FROM base
)
SELECT
  CASE WHEN pid IN ('-', 'NS/NC') THEN NULL ELSE pid END AS pid,
  CASE WHEN regexp_matches(CASE WHEN fecha_visita_datos_clinicos IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_datos_clinicos END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN fecha_visita_datos_clinicos IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_datos_clinicos END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN fecha_visita_datos_clinicos IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_datos_clinicos END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_visita_datos_clinicos IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_datos_clinicos END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_visita_datos_clinicos IN ('-', 'NS/NC') THEN NULL ELSE fecha_visita_datos_clinicos END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_primera_visita,
  CASE WHEN regexp_matches(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_diagnostico,
  CASE WHEN otros_antecedentes_de_interes IN ('-', 'NS/NC') THEN NULL ELSE otros_antecedentes_de_interes END AS antecedentes_otros,
  CASE CASE WHEN historia_familiar IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS historia_familiar,
  CASE CASE WHEN historia_familiar_motoneurona IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar_motoneurona END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS historia_familiar_motoneurona,
  CASE WHEN historia_familiar_motoneurona_quien IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar_motoneurona_quien END AS historia_familiar_motoneurona_grado,
  CASE CASE WHEN historia_familiar_alzheimer IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar_alzheimer END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS historia_familiar_alzheimer,
  CASE WHEN historia_familiar_alzheimer_quien IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar_alzheimer_quien END AS historia_familiar_alzheimer_grado,
  CASE CASE WHEN historia_familiar_parkinson IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar_parkinson END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS historia_familiar_parkinson,
  CASE WHEN historia_familiar_parkinson_quien IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar_parkinson_quien END AS historia_familiar_parkinson_grado,
  CASE WHEN historia_familiar_cual IN ('-', 'NS/NC') THEN NULL ELSE historia_familiar_cual END AS historia_familiar_otros,
  CASE CASE WHEN deterioro_cognitivo IN ('-', 'NS/NC') THEN NULL ELSE deterioro_cognitivo END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS deterioro_cognitivo,
  CASE WHEN CASE CASE WHEN estudio_cognitivo IN ('-', 'NS/NC') THEN NULL ELSE estudio_cognitivo END WHEN 'Deterioro Cognitivo Leve cognitivo (DCL cognitivo)' THEN 'DCL-Cognitivo' WHEN 'Deterioro Cognitivo Leve conductual (DCL conductual)' THEN 'DCL-Conductual' WHEN 'Deterioro Cognitivo Leve mixto (DCL mixto)' THEN 'DCL-Mixto' WHEN 'Demencia frontotemporal' THEN 'DFT' WHEN 'Demencia tipo alzheimer' THEN 'DTA' ELSE CASE WHEN estudio_cognitivo IN ('-', 'NS/NC') THEN NULL ELSE estudio_cognitivo END END IN ('Otros', 'Normal', 'DCL-Cognitivo', 'DCL-Conductual', 'DCL-Mixto', 'DTA', 'DFT') THEN CASE CASE WHEN estudio_cognitivo IN ('-', 'NS/NC') THEN NULL ELSE estudio_cognitivo END WHEN 'Deterioro Cognitivo Leve cognitivo (DCL cognitivo)' THEN 'DCL-Cognitivo' WHEN 'Deterioro Cognitivo Leve conductual (DCL conductual)' THEN 'DCL-Conductual' WHEN 'Deterioro Cognitivo Leve mixto (DCL mixto)' THEN 'DCL-Mixto' WHEN 'Demencia frontotemporal' THEN 'DFT' WHEN 'Demencia tipo alzheimer' THEN 'DTA' ELSE CASE WHEN estudio_cognitivo IN ('-', 'NS/NC') THEN NULL ELSE estudio_cognitivo END END END AS resultado_estudio_cognitivo,
  CASE WHEN estudio_cognitivo_otros IN ('-', 'NS/NC') THEN NULL ELSE estudio_cognitivo_otros END AS resultado_estudio_cognitivo_otros,
  CASE WHEN CASE CASE WHEN fenotipo_al_diagnostico IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_diagnostico END WHEN 'Atrofia Muscular Progresiva (AMP)' THEN 'AMP' WHEN 'Esclerosis Lateral Primaria (ELP)' THEN 'ELP' WHEN 'Parálisis bulbar progresiva' THEN 'PBP' WHEN 'Flail arm' THEN 'Flail-Arm' WHEN 'Flail leg' THEN 'Flail-Leg' WHEN 'Hemipléjica (Mills)' THEN 'Hemiplejica' WHEN 'Monomiélica' THEN 'Monomielica' WHEN 'Pseudopolineurítica' THEN 'Pseudopolineuritica' ELSE CASE WHEN fenotipo_al_diagnostico IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_diagnostico END END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE CASE WHEN fenotipo_al_diagnostico IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_diagnostico END WHEN 'Atrofia Muscular Progresiva (AMP)' THEN 'AMP' WHEN 'Esclerosis Lateral Primaria (ELP)' THEN 'ELP' WHEN 'Parálisis bulbar progresiva' THEN 'PBP' WHEN 'Flail arm' THEN 'Flail-Arm' WHEN 'Flail leg' THEN 'Flail-Leg' WHEN 'Hemipléjica (Mills)' THEN 'Hemiplejica' WHEN 'Monomiélica' THEN 'Monomielica' WHEN 'Pseudopolineurítica' THEN 'Pseudopolineuritica' ELSE CASE WHEN fenotipo_al_diagnostico IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_diagnostico END END END AS fenotipo_al_diagnostico,
  CASE WHEN CASE CASE WHEN fenotipo_al_exitus IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_exitus END WHEN 'Atrofia Muscular Progresiva (AMP)' THEN 'AMP' WHEN 'Esclerosis Lateral Primaria (ELP)' THEN 'ELP' WHEN 'Parálisis bulbar progresiva' THEN 'PBP' WHEN 'Flail arm' THEN 'Flail-Arm' WHEN 'Flail leg' THEN 'Flail-Leg' WHEN 'Hemipléjica (Mills)' THEN 'Hemiplejica' WHEN 'Monomiélica' THEN 'Monomielica' WHEN 'Pseudopolineurítica' THEN 'Pseudopolineuritica' ELSE CASE WHEN fenotipo_al_exitus IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_exitus END END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE CASE WHEN fenotipo_al_exitus IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_exitus END WHEN 'Atrofia Muscular Progresiva (AMP)' THEN 'AMP' WHEN 'Esclerosis Lateral Primaria (ELP)' THEN 'ELP' WHEN 'Parálisis bulbar progresiva' THEN 'PBP' WHEN 'Flail arm' THEN 'Flail-Arm' WHEN 'Flail leg' THEN 'Flail-Leg' WHEN 'Hemipléjica (Mills)' THEN 'Hemiplejica' WHEN 'Monomiélica' THEN 'Monomielica' WHEN 'Pseudopolineurítica' THEN 'Pseudopolineuritica' ELSE CASE WHEN fenotipo_al_exitus IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_exitus END END END AS fenotipo_al_exitus,
  CASE WHEN fenotipo_al_exitus_otro IN ('-', 'NS/NC') THEN NULL ELSE fenotipo_al_exitus_otro END AS fenotipo_al_exitus_otro,
  CASE WHEN fumador IN ('-', 'NS/NC', '') THEN NULL ELSE fumador END AS fumador,
  CASE WHEN (o1 IN ('MMSS', 'EESS') OR o2 IN ('MMSS', 'EESS') OR o3 IN ('MMSS', 'EESS')) THEN 'MMSS' WHEN (o1 IN ('MMII', 'EEII') OR o2 IN ('MMII', 'EEII') OR o3 IN ('MMII', 'EEII')) THEN 'MMII' WHEN (o1 IN ('AMBAS', 'MMSS Y MMII', 'AMBAS IZQUIERDA') OR o2 IN ('AMBAS', 'MMSS Y MMII', 'AMBAS IZQUIERDA') OR o3 IN ('AMBAS', 'MMSS Y MMII', 'AMBAS IZQUIERDA')) OR (regexp_matches(o1, 'GENERALIZAD[OA]') OR regexp_matches(o2, 'GENERALIZAD[OA]') OR regexp_matches(o3, 'GENERALIZAD[OA]')) THEN 'MMSS+MMII' WHEN (o1 IN ('BULBAR') OR o2 IN ('BULBAR') OR o3 IN ('BULBAR')) THEN 'Bulbar' WHEN (regexp_matches(o1, 'RESPIRATORI[OA]') OR regexp_matches(o2, 'RESPIRATORI[OA]') OR regexp_matches(o3, 'RESPIRATORI[OA]')) THEN 'Respiratoria' END AS patron_debilidad_inicial,
  CASE WHEN (o1 IN ('BMN') OR o2 IN ('BMN') OR o3 IN ('BMN')) THEN 'MNS+MNI' WHEN (o1 IN ('UMN->BMN', 'UMN') OR o2 IN ('UMN->BMN', 'UMN') OR o3 IN ('UMN->BMN', 'UMN')) THEN 'MNS' WHEN (o1 IN ('LMN') OR o2 IN ('LMN') OR o3 IN ('LMN')) THEN 'MNI' END AS afectacion_motoneurona_inicial,
  CASE WHEN (o1 IN ('PREDOMINIO UMN') OR o2 IN ('PREDOMINIO UMN') OR o3 IN ('PREDOMINIO UMN')) THEN 'MNS' WHEN (o1 IN ('PREDOMINIO LMN') OR o2 IN ('PREDOMINIO LMN') OR o3 IN ('PREDOMINIO LMN')) THEN 'MNI' WHEN (o1 IN ('NINGUN PREDOMINIO', 'NINGUN PREDOMINIO+EXTRAPIRAMIDAL', 'PREDOMINIO LMN EN MMSS y PREDOMINIO UMN EN MMSS') OR o2 IN ('NINGUN PREDOMINIO', 'NINGUN PREDOMINIO+EXTRAPIRAMIDAL', 'PREDOMINIO LMN EN MMSS y PREDOMINIO UMN EN MMSS') OR o3 IN ('NINGUN PREDOMINIO', 'NINGUN PREDOMINIO+EXTRAPIRAMIDAL', 'PREDOMINIO LMN EN MMSS y PREDOMINIO UMN EN MMSS')) THEN 'Ninguno' WHEN (o1 IN ('UMN') OR o2 IN ('UMN') OR o3 IN ('UMN')) THEN 'MNS' WHEN (o1 IN ('LMN') OR o2 IN ('LMN') OR o3 IN ('LMN')) THEN 'MNI' END AS predominio_motoneurona_inicial,
  CASE WHEN CASE WHEN resultado_estudio_c9 IN ('-', 'NS/NC') THEN NULL ELSE resultado_estudio_c9 END IN ('Normal', 'Alterado') THEN CASE WHEN resultado_estudio_c9 IN ('-', 'NS/NC') THEN NULL ELSE resultado_estudio_c9 END END AS estudio_gen_c9,
  CASE WHEN CASE WHEN resultado_estudio_sod1 IN ('-', 'NS/NC') THEN NULL ELSE resultado_estudio_sod1 END IN ('Normal', 'Alterado') THEN CASE WHEN resultado_estudio_sod1 IN ('-', 'NS/NC') THEN NULL ELSE resultado_estudio_sod1 END END AS estudio_gen_sod1,
  CASE WHEN ((regexp_matches(g1, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(g1, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(g2, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(g2, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(g3, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(g3, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)'))) THEN 'Normal' WHEN ((regexp_matches(g1, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(g1, '(?i)(^|[^\pL\p{Nd}_])(?:INTERMEDI[AO]?)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(g2, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(g2, '(?i)(^|[^\pL\p{Nd}_])(?:INTERMEDI[AO]?)([^\pL\p{Nd}_]|$)')) OR (regexp_matches(g3, '(?i)(^|[^\pL\p{Nd}_])(?:ATXN2)([^\pL\p{Nd}_]|$)') AND regexp_matches(g3, '(?i)(^|[^\pL\p{Nd}_])(?:INTERMEDI[AO]?)([^\pL\p{Nd}_]|$)'))) THEN 'Alterado' END AS estudio_gen_atxn2,
  CASE WHEN regexp_matches(gen, '(?i)(^|[^\pL\p{Nd}_])(?:KENNEDY)([^\pL\p{Nd}_]|$)') AND regexp_matches(gen, '(?i)(^|[^\pL\p{Nd}_])(?:NORMAL)([^\pL\p{Nd}_]|$)') THEN 'Normal' WHEN regexp_matches(gen, '(?i)(^|[^\pL\p{Nd}_])(?:KENNEDY)([^\pL\p{Nd}_]|$)') AND regexp_matches(gen, '(?i)(^|[^\pL\p{Nd}_])(?:POSITIVO)([^\pL\p{Nd}_]|$)') THEN 'Alterado' END AS estudio_gen_kennedy,
  gen AS estudio_gen_otros,
  CASE CASE WHEN riluzol IN ('-', 'NS/NC') THEN NULL ELSE riluzol END WHEN 'Sí' THEN TRUE WHEN 'No' THEN FALSE END AS riluzol,
  CASE WHEN regexp_matches(CASE WHEN fecha_inicio_riluzol IN ('-', 'NS/NC') THEN NULL ELSE fecha_inicio_riluzol END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN fecha_inicio_riluzol IN ('-', 'NS/NC') THEN NULL ELSE fecha_inicio_riluzol END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN fecha_inicio_riluzol IN ('-', 'NS/NC') THEN NULL ELSE fecha_inicio_riluzol END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_inicio_riluzol IN ('-', 'NS/NC') THEN NULL ELSE fecha_inicio_riluzol END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_inicio_riluzol IN ('-', 'NS/NC') THEN NULL ELSE fecha_inicio_riluzol END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_inicio_riluzol
FROM split
