-- The stored assessments table, every column as text.
SELECT * FROM esc_val_ela
