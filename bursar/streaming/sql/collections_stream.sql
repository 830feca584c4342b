SELECT payment_date, coalesce(students.department, 'Unknown') AS department, payment_method,
       count(*) AS payment_count, sum(amount_paid)::DECIMAL(20,2) AS total_collected,
       count(*) FILTER (payments.created_at::DATE > payment_date) AS late_count,
       coalesce(sum(amount_paid) FILTER (payments.created_at::DATE > payment_date), 0)::DECIMAL(20,2)
           AS late_amount
FROM payments LEFT JOIN students USING (student_id)
GROUP BY ALL
