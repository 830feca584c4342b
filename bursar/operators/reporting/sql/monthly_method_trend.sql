WITH cells AS (
    SELECT strftime(payment_date, '%Y-%m') AS payment_month, payment_method,
           count(*) AS total_transactions, sum(amount_paid)::DECIMAL(20,2) AS total_collected
    FROM payments GROUP BY ALL
)
SELECT *,
       (((total_collected * 10000000)::HUGEINT // total_transactions)::DECIMAL(20,0) * 0.0000001)
           ::DECIMAL(14,6) AS avg_payment,
       count(*) OVER method AS method_total_count,
       (sum(total_transactions) OVER method)::BIGINT AS method_transactions
FROM cells
WINDOW method AS (PARTITION BY payment_method)
ORDER BY payment_month, list_position(['Cash', 'Bank Transfer', 'Online', 'Cheque'], payment_method)
