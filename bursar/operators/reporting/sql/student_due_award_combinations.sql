-- Every student, once per due and approved award.
SELECT students.* EXCLUDE (status), dues.* EXCLUDE (student_id), awards.* EXCLUDE (student_id)
FROM students
LEFT JOIN dues USING (student_id)
LEFT JOIN {{approved_applications}} awards USING (student_id)
