-- Assessment rows with a stored patient key and visit date.
SELECT id, pid, fecha_visita_esc_val_ela AS fecha_visita FROM esc_val_ela WHERE pid IS NOT NULL AND fecha_visita_esc_val_ela IS NOT NULL
