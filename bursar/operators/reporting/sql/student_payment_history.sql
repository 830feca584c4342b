SELECT payment_id, student_id,
       row_number() OVER (PARTITION BY student_id ORDER BY payment_date DESC, payment_id) AS line_no,
       amount_paid, payment_date, payment_method, receipt_no
FROM payments SEMI JOIN statement_requests USING (student_id)
