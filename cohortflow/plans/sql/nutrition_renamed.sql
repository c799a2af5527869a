-- The nutrition export under its cleaned column names.
SELECT id AS "id", pid AS "pid", fecha_visita_datos_antro AS "fecha_visita", estatura AS "estatura", peso AS "peso", peso_premorbido AS "peso_premorbido", peso_colocacion_peg AS "peso_colocacion_peg", imc_actual AS "imc", indicacion_peg AS "indicacion_peg", motivo_indicacion_disfagia AS "motivo_indicacion_disfagia", motivo_indicacion_perdida_peso AS "motivo_indicacion_perdida_peso", motivo_indicacion_insuf_respiratoria AS "motivo_indicacion_insuf_respiratoria", fecha_indicacion_peg AS "fecha_indicacion_peg", portador_peg AS "portador_peg", fecha_colocacion_peg AS "fecha_colocacion_peg", complicacion_peg AS "complicacion_peg", fecha_complicacion_peg AS "fecha_complicacion_peg", uso_peg AS "uso_peg", retirada AS "retirada_peg", espesante AS "espesante", disfagia AS "disfagia", suplementacion_nutricional_oral AS "supl_oral", fecha_suplementacion_nutricional AS "fecha_inicio_supl_oral", suplementacion_nutricional_entera AS "supl_enteral", fecha_inicio_suplementacion_nutricional_entera AS "fecha_inicio_supl_enteral", restrenimiento AS "estreñimiento", laxante AS "laxante", created_datetime AS "created_datetime", updated_datetime AS "updated_datetime" FROM datos_antro
