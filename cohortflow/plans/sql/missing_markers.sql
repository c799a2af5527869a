-- Missing-value markers '-' and 'NS/NC' to NULL in patient registrations; '' kept.
SELECT
  id,
  CASE WHEN nhc IN ('-', 'NS/NC') THEN NULL ELSE nhc END AS nhc,
  CASE WHEN sexo IN ('-', 'NS/NC') THEN NULL ELSE sexo END AS sexo,
  CASE WHEN cip IN ('-', 'NS/NC') THEN NULL ELSE cip END AS cip,
  CASE WHEN ultima_ocupacion IN ('-', 'NS/NC') THEN NULL ELSE ultima_ocupacion END AS ultima_ocupacion,
  CASE WHEN municipio_residencia IN ('-', 'NS/NC') THEN NULL ELSE municipio_residencia END AS municipio_residencia
FROM pacientes
