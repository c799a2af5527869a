-- Diagnostic records whose pid text equals no excluded pid.
SELECT c.id, c.pid
FROM datos_clinicos c
WHERE NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.pid = c.pid)
