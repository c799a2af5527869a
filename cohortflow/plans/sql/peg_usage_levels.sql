-- Feeding-tube use recoded onto its four ordered levels, with the rank.
SELECT id, updated_datetime, CASE WHEN CASE uso_peg WHEN 'HidratacionMeditacion' THEN 'Hidratacion + Medicacion' WHEN 'HidratacionMedicaciónNutricionParcial' THEN 'Hidratacion + Medicacion + Nutricion parcial' WHEN 'NutricionCompleta' THEN 'Nutricion completa' ELSE uso_peg END IN ('Hidratacion', 'Hidratacion + Medicacion', 'Hidratacion + Medicacion + Nutricion parcial', 'Nutricion completa') THEN CASE uso_peg WHEN 'HidratacionMeditacion' THEN 'Hidratacion + Medicacion' WHEN 'HidratacionMedicaciónNutricionParcial' THEN 'Hidratacion + Medicacion + Nutricion parcial' WHEN 'NutricionCompleta' THEN 'Nutricion completa' ELSE uso_peg END END AS uso_peg, CASE CASE WHEN CASE uso_peg WHEN 'HidratacionMeditacion' THEN 'Hidratacion + Medicacion' WHEN 'HidratacionMedicaciónNutricionParcial' THEN 'Hidratacion + Medicacion + Nutricion parcial' WHEN 'NutricionCompleta' THEN 'Nutricion completa' ELSE uso_peg END IN ('Hidratacion', 'Hidratacion + Medicacion', 'Hidratacion + Medicacion + Nutricion parcial', 'Nutricion completa') THEN CASE uso_peg WHEN 'HidratacionMeditacion' THEN 'Hidratacion + Medicacion' WHEN 'HidratacionMedicaciónNutricionParcial' THEN 'Hidratacion + Medicacion + Nutricion parcial' WHEN 'NutricionCompleta' THEN 'Nutricion completa' ELSE uso_peg END END WHEN 'Hidratacion' THEN 1 WHEN 'Hidratacion + Medicacion' THEN 2 WHEN 'Hidratacion + Medicacion + Nutricion parcial' THEN 3 WHEN 'Nutricion completa' THEN 4 END AS uso_peg_rank FROM datos_antro
