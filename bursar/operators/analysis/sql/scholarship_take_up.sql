SELECT scholarship_id, scholarship_name,
       count(DISTINCT students.student_id) AS eligible_students,
       count(DISTINCT applied.student_id) AS eligible_applicants,
       (100 * eligible_applicants / nullif(eligible_students, 0))::DECIMAL(28,10)::DECIMAL(5,2)
           AS take_up_pct
FROM scholarships
LEFT JOIN students ON students.status = 'Active' AND gpa >= coalesce(min_gpa_required, 0)
LEFT JOIN scholarship_applications applied USING (student_id, scholarship_id)
WHERE is_active
GROUP BY scholarship_id, scholarship_name
