SELECT payment_method, payment_count AS total_transactions, total_amount,
       (total_amount / payment_count)::DECIMAL(28,8)::DECIMAL(10,0) AS avg_amount,
       (100 * payment_count / sum(payment_count) OVER ())::DECIMAL(28,10)::DECIMAL(4,1)
           AS pct_of_total
FROM {{payment_method_share}}
ORDER BY total_amount DESC, payment_method
