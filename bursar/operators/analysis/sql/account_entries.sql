SELECT 'CHARGE' AS entry_type, due_id AS entry_id, student_id, due_date AS entry_date,
       total_fee AS amount
FROM dues
UNION ALL
SELECT 'PAYMENT', payment_id, student_id, payment_date, -amount_paid FROM payments
