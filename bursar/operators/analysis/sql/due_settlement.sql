WITH charged AS (
    SELECT *, sum(total_fee) OVER (PARTITION BY student_id ORDER BY due_date, due_id) AS so_far
    FROM dues WHERE total_fee > 0
), paid AS (
    SELECT DISTINCT student_id, payment_date,
           sum(amount_paid) OVER (PARTITION BY student_id ORDER BY payment_date) AS so_far
    FROM payments
)
SELECT due_id, charged.student_id, due_date, total_fee, min(payment_date) AS settled_on,
       (min(payment_date) - due_date)::INTEGER AS days_to_settle
FROM charged LEFT JOIN paid ON paid.student_id = charged.student_id AND paid.so_far >= charged.so_far
GROUP BY due_id, charged.student_id, due_date, total_fee
