SELECT table_name, column_count, row_count, max_id, orphan_rows, total::DECIMAL(20,2) AS control_total
FROM (
    SELECT 'students', 13, count(*), max(student_id), 0, sum(gpa) FROM students
    UNION ALL
    SELECT 'fee_structure', 9, count(*), max(fee_id), 0,
           sum(tuition_fee + lab_fee + library_fee + exam_fee)
    FROM fee_structure
    UNION ALL
    SELECT 'scholarships', 8, count(*), max(scholarship_id), 0, sum(coverage_percent) FROM scholarships
    UNION ALL
    SELECT 'dues', 10, count(*), max(due_id),
           count(*) FILTER (student_id NOT IN (SELECT student_id FROM students)
                            OR fee_id NOT IN (SELECT fee_id FROM fee_structure)),
           sum(total_fee - amount_paid)
    FROM dues
    UNION ALL
    SELECT 'payments', 9, count(*), max(payment_id),
           count(*) FILTER (student_id NOT IN (SELECT student_id FROM students)
                            OR fee_id NOT IN (SELECT fee_id FROM fee_structure)),
           sum(amount_paid)
    FROM payments
    UNION ALL
    SELECT 'scholarship_applications', 9, count(*), max(application_id),
           count(*) FILTER (student_id NOT IN (SELECT student_id FROM students)
                            OR scholarship_id NOT IN (SELECT scholarship_id FROM scholarships)),
           sum(awarded_amount)
    FROM scholarship_applications
) stored(table_name, column_count, row_count, max_id, orphan_rows, total)
