SELECT student_id, due_id, application_id, reg_no, full_name, program, semester, gpa,
       total_fee, amount_paid, balance, late_fine, status,
       coalesce(awarded_amount, 0)::DECIMAL(10,2) AS scholarship_awarded,
       scholarship_name, scholarship_type
FROM {{student_due_award_combinations}}
SEMI JOIN statement_requests USING (student_id)
LEFT JOIN scholarships USING (scholarship_id)
