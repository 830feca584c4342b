SELECT due_id, student_id, reg_no, full_name, program, semester, phone, email,
       balance AS amount_due, late_fine, balance + late_fine AS total_payable, due_date,
       (DATE '2025-04-15' - due_date)::INTEGER AS days_overdue
FROM {{dues_with_students}}
WHERE status IN ('Overdue', 'Partial')
