SELECT program,
       count(*) FILTER (semester = 1) AS semester_1, count(*) FILTER (semester = 2) AS semester_2,
       count(*) FILTER (semester = 3) AS semester_3, count(*) FILTER (semester = 4) AS semester_4,
       count(*) FILTER (semester = 5) AS semester_5, count(*) FILTER (semester = 6) AS semester_6,
       count(*) FILTER (semester = 7) AS semester_7, count(*) FILTER (semester = 8) AS semester_8
FROM students
GROUP BY program
ORDER BY program
