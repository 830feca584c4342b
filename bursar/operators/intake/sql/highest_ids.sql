SELECT 'students' AS target_table, coalesce(max(student_id), 0) AS highest FROM students
UNION ALL SELECT 'fee_structure', coalesce(max(fee_id), 0) FROM fee_structure
UNION ALL SELECT 'scholarships', coalesce(max(scholarship_id), 0) FROM scholarships
UNION ALL SELECT 'dues', coalesce(max(due_id), 0) FROM dues
UNION ALL SELECT 'payments', coalesce(max(payment_id), 0) FROM payments
UNION ALL SELECT 'scholarship_applications', coalesce(max(application_id), 0)
          FROM scholarship_applications
