-- Latest stored version of each assessment row by updated_datetime read as a timestamp.
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY strptime(updated_datetime, '%Y-%m-%d %H:%M:%S') DESC
  ) AS rn
  FROM esc_val_ela
)
WHERE rn = 1
