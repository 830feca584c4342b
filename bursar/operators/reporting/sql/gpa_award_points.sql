SELECT application_id, student_id, gpa, program, awarded_amount, scholarship_type
FROM {{approved_applications}}
JOIN students USING (student_id)
JOIN scholarships USING (scholarship_id)
