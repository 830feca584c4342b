SELECT department, everyone AS total_students, total_expected, total_collected, total_outstanding,
       rate AS collection_rate_pct,
       coalesce(paid_count, 0) AS paid_count,
       coalesce(partial_count, 0) AS partial_count,
       coalesce(unpaid_count, 0) AS unpaid_count,
       CASE WHEN rate >= 80 THEN 'green' WHEN rate >= 50 THEN 'orange' ELSE 'red' END AS band
FROM (SELECT department, count(*) AS everyone FROM students GROUP BY department)
LEFT JOIN (
    SELECT *, (100 * total_collected / nullif(total_expected, 0))::DECIMAL(28,10)::DECIMAL(18,1) AS rate
    FROM {{department_summary}}
) USING (department)
