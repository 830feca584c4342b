WITH bills AS (
    SELECT student_id, fee_id, sum(total_fee) AS billed, max(due_date) AS last_due,
           unnest(['not due', '1-30', '31-60', '61-90', 'over 90']) AS age_bucket,
           unnest([NULL, 1, 31, 61, 91]) AS first_day
    FROM dues GROUP BY student_id, fee_id HAVING last_due <= DATE '2025-04-15' - 365
), outcomes AS (
    SELECT age_bucket,
           greatest(0, billed - coalesce(sum(amount_paid), 0)) AS lost,
           greatest(0, billed - coalesce(sum(amount_paid) FILTER (payment_date < last_due + first_day), 0))
               AS exposed
    FROM bills
    LEFT JOIN (FROM payments WHERE payment_date <= DATE '2025-04-15') USING (student_id, fee_id)
    GROUP BY student_id, fee_id, billed, age_bucket
), rates AS (
    SELECT age_bucket,
           (100 * sum(lost) / nullif(sum(exposed), 0))::DECIMAL(28,10)::DECIMAL(5,2) AS loss_rate_pct
    FROM outcomes GROUP BY age_bucket
)
SELECT department, age_bucket, outstanding, loss_rate_pct,
       (outstanding * loss_rate_pct * 0.01)::DECIMAL(20,2) AS provision
FROM {{receivables_aging}} LEFT JOIN rates USING (age_bucket)
