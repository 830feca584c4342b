WITH buckets AS (
    SELECT department,
           CASE WHEN age <= 0 THEN 'not due' WHEN age <= 30 THEN '1-30' WHEN age <= 60 THEN '31-60'
                WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_bucket,
           count(*) AS due_count, count(DISTINCT student_id) AS student_count,
           sum(balance)::DECIMAL(20,2) AS outstanding,
           sum(coalesce(late_fine, 0))::DECIMAL(20,2) AS fines
    FROM (SELECT *, DATE '2025-04-15' - due_date AS age FROM {{dues_with_students}})
    WHERE balance > 0
    GROUP BY ALL
)
SELECT *,
       (100 * outstanding / sum(outstanding) OVER (PARTITION BY department))
           ::DECIMAL(28,10)::DECIMAL(4,1) AS share_pct
FROM buckets
