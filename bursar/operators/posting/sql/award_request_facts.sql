-- Each request once, with what decides it.
SELECT request_id, requests.student_id, requests.scholarship_id, gpa, min_gpa_required,
       scholarship_name, students.student_id + scholarships.scholarship_id IS NOT NULL AS is_known,
       (first_bill * coverage_percent * 0.01)::DECIMAL(10,2) AS award
FROM (SELECT DISTINCT * FROM award_requests) requests
LEFT JOIN students USING (student_id)
LEFT JOIN scholarships USING (scholarship_id)
LEFT JOIN {{first_bills}} USING (student_id)
