SELECT due_id, application_id, reg_no, full_name, program, scholarship_name, coverage_percent,
       awarded_amount, balance AS still_outstanding, status AS payment_status
FROM {{student_due_award_combinations}} JOIN scholarships USING (scholarship_id)
WHERE balance > 0
ORDER BY still_outstanding DESC, due_id, application_id
