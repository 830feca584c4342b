SELECT program, count(*) AS student_count
FROM students
GROUP BY program
ORDER BY student_count DESC, program
