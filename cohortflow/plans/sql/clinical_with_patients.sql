-- Diagnostic records (excluded patients removed) with each registration of their patient.
WITH
patients AS (
  SELECT CASE WHEN pid IN ('-', 'NS/NC') THEN NULL ELSE pid END AS pid, CASE WHEN regexp_matches(CASE WHEN nhc IN ('-', 'NS/NC') THEN NULL ELSE nhc END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(CASE WHEN nhc IN ('-', 'NS/NC') THEN NULL ELSE nhc END, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS nhc, CASE WHEN cip IN ('-', 'NS/NC') THEN NULL ELSE cip END AS cip,
    CASE sexo WHEN 'Hombre' THEN 'Male' WHEN 'Mujer' THEN 'Female' END AS sexo,
    CASE WHEN regexp_matches(CASE WHEN fecha_nacimiento IN ('-', 'NS/NC') THEN NULL ELSE fecha_nacimiento END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN fecha_nacimiento IN ('-', 'NS/NC') THEN NULL ELSE fecha_nacimiento END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN fecha_nacimiento IN ('-', 'NS/NC') THEN NULL ELSE fecha_nacimiento END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_nacimiento IN ('-', 'NS/NC') THEN NULL ELSE fecha_nacimiento END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_nacimiento IN ('-', 'NS/NC') THEN NULL ELSE fecha_nacimiento END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_nacimiento
  FROM pacientes
),
clinical AS (
  SELECT CASE WHEN pid IN ('-', 'NS/NC') THEN NULL ELSE pid END AS pid, CASE WHEN regexp_matches(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})') AND CAST(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3) AS INTEGER) > 0 THEN CAST(try_strptime(lpad(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 3), 4, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 2), 2, '0') || '-' || lpad(regexp_extract(CASE WHEN fecha_diagnostico_ELA IN ('-', 'NS/NC') THEN NULL ELSE fecha_diagnostico_ELA END, '^ *([0-9]{1,2})- *([0-9]{1,2})- *([0-9]{1,4})', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS fecha_diagnostico
  FROM datos_clinicos c
  WHERE NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.pid = CASE WHEN c.pid IN ('-', 'NS/NC') THEN NULL ELSE c.pid END)
)
SELECT c.pid, c.fecha_diagnostico, p.nhc, p.cip, p.sexo, p.fecha_nacimiento
FROM clinical c LEFT JOIN patients p ON c.pid IS NOT DISTINCT FROM p.pid
