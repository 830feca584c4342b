SELECT *, repeat('█', floor(pct / 5)::INTEGER) AS bar
FROM (
    SELECT status, count(*) AS due_count,
           (100 * count(*) / (SELECT count(*) FROM dues))::DECIMAL(28,10)::DECIMAL(4,1) AS pct
    FROM dues WHERE status IS NOT NULL GROUP BY status
)
ORDER BY due_count DESC, status
