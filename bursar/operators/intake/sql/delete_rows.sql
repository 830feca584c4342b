WITH leaving AS (
    SELECT student_id FROM students SEMI JOIN delete_requests USING (student_id)
), children AS (
    SELECT due_id, student_id, fee_id FROM dues
    UNION ALL BY NAME SELECT payment_id, student_id, fee_id FROM payments
    UNION ALL BY NAME SELECT application_id, student_id, scholarship_id FROM scholarship_applications
), remaining AS (
    SELECT * FROM children ANTI JOIN leaving USING (student_id)
), stored AS (
    SELECT 'students' AS target_table, student_id AS row_id, due_id, payment_id, application_id
    FROM students LEFT JOIN children USING (student_id)
    UNION ALL
    SELECT 'fee_structure', fee_id, due_id, payment_id, application_id
    FROM fee_structure LEFT JOIN remaining USING (fee_id)
    UNION ALL
    SELECT 'scholarships', scholarship_id, due_id, payment_id, application_id
    FROM scholarships LEFT JOIN remaining USING (scholarship_id)
), targets AS (
    SELECT 'students' AS target_table, student_id AS row_id FROM delete_requests
    UNION SELECT 'fee_structure', fee_id FROM delete_requests
    UNION SELECT 'scholarships', scholarship_id FROM delete_requests
)
SELECT target_table, row_id,
       CASE WHEN count(stored.row_id) = 0 THEN 'NOT_FOUND'
            WHEN target_table != 'students' AND count(coalesce(due_id, payment_id, application_id)) > 0
                THEN 'BLOCKED'
            ELSE 'DELETED' END AS outcome,
       count(due_id) AS due_rows, count(payment_id) AS payment_rows,
       count(application_id) AS application_rows
FROM targets LEFT JOIN stored USING (target_table, row_id)
WHERE row_id IS NOT NULL
GROUP BY target_table, row_id
