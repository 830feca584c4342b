SELECT *, row_number() OVER (ORDER BY amount_due DESC NULLS LAST, due_id) AS report_position
FROM {{overdue_students}}
ORDER BY report_position
