-- The total of each student's lowest due id.
SELECT DISTINCT ON (student_id) student_id, total_fee AS first_bill FROM dues ORDER BY student_id, due_id
