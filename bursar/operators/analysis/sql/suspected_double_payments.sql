SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id,
       student_id, fee_id, amount_paid, payment_date,
       (payment_date - lag(payment_date) OVER alike)::INTEGER AS days_apart
FROM payments
WINDOW alike AS (PARTITION BY student_id, fee_id, amount_paid ORDER BY payment_date, payment_id)
QUALIFY days_apart <= 3
