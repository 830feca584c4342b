SELECT student_id, due_id, application_id, reg_no, full_name, program, department, semester, gpa,
       (SELECT p.total_fee FROM fee_structure p WHERE p.fee_id = c.fee_id) AS semester_fee,
       amount_paid, balance AS outstanding_balance, late_fine, status AS payment_status,
       coalesce(awarded_amount, 0)::DECIMAL(10,2) AS scholarship_amount, scholarship_type
FROM {{student_due_award_combinations}} c
LEFT JOIN scholarships USING (scholarship_id)
