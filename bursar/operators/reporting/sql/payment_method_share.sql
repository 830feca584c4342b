SELECT payment_method, sum(amount_paid)::DECIMAL(20,2) AS total_amount, count(*) AS payment_count,
       (100 * total_amount / (SELECT nullif(sum(amount_paid), 0) FROM payments))
           ::DECIMAL(28,10)::DECIMAL(18,1) AS share_pct
FROM payments
GROUP BY payment_method
ORDER BY payment_method
