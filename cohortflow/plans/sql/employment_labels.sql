-- Employment at onset: recodes, markers and '' to NULL, other answers kept.
SELECT id, CASE WHEN CASE situacion_laboral_actual WHEN 'Parado' THEN 'En paro (sin subsidio)' WHEN 'Parado con subsidio | Prestación' THEN 'En paro (con subsidio)' WHEN 'Incapacitado (o con invalidez permanente)' THEN 'Incapacitado' WHEN 'Otra' THEN 'Otros' ELSE situacion_laboral_actual END IN ('-', 'NS/NC', '') THEN NULL ELSE CASE situacion_laboral_actual WHEN 'Parado' THEN 'En paro (sin subsidio)' WHEN 'Parado con subsidio | Prestación' THEN 'En paro (con subsidio)' WHEN 'Incapacitado (o con invalidez permanente)' THEN 'Incapacitado' WHEN 'Otra' THEN 'Otros' ELSE situacion_laboral_actual END END AS situacion_laboral_al_inicio FROM pacientes
