SELECT 'students' AS table_name, count(*) AS row_count FROM students
UNION ALL SELECT 'fee_structure', count(*) FROM fee_structure
UNION ALL SELECT 'scholarships', count(*) FROM scholarships
UNION ALL SELECT 'dues', count(*) FROM dues
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'scholarship_applications', count(*) FROM scholarship_applications
