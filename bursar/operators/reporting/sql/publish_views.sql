SELECT view_name, row_count, total::DECIMAL(20,2) AS control_total
FROM (
    SELECT 'student_financial_summary', count(*), sum(outstanding_balance)
    FROM {{student_financial_summary}}
    UNION ALL SELECT 'department_summary', count(*), sum(total_outstanding) FROM {{department_summary}}
    UNION ALL SELECT 'scholarship_summary', count(*), sum(total_awarded) FROM {{scholarship_summary}}
    UNION ALL SELECT 'overdue_students', count(*), sum(total_payable) FROM {{overdue_students}}
) controls(view_name, row_count, total)
