-- Every due of a stored student, beside that student.
SELECT dues.*, students.* EXCLUDE (student_id, status) FROM dues JOIN students USING (student_id)
