SELECT strftime(payment_date, '%Y-%m') AS payment_month,
       sum(amount_paid)::DECIMAL(20,2) AS total_collected, count(*) AS payment_count
FROM payments
GROUP BY ALL
ORDER BY payment_month
