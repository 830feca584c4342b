SELECT DISTINCT payment_date,
       (sum(amount_paid) OVER (PARTITION BY payment_date))::DECIMAL(20,2) AS daily_total,
       (sum(amount_paid) OVER (ORDER BY payment_date))::DECIMAL(20,2) AS running_total,
       (100 * daily_total / nullif(sum(amount_paid) OVER (), 0))::DECIMAL(28,12)::DECIMAL(18,2)
           AS pct_of_all_payments
FROM payments
ORDER BY payment_date
