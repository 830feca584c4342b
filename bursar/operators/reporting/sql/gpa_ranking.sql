SELECT student_id, program, full_name, reg_no, semester, gpa,
       rank() OVER (peers ORDER BY gpa DESC NULLS LAST) AS program_rank,
       dense_rank() OVER (ORDER BY gpa DESC NULLS LAST) AS overall_rank,
       (avg(gpa) OVER peers)::DECIMAL(28,12)::DECIMAL(3,2) AS program_avg_gpa
FROM students
WINDOW peers AS (PARTITION BY program)
ORDER BY list_position({{declared_programs}}, program), program_rank, student_id
