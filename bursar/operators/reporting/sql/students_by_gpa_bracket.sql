-- The GPA brackets, by their lowest GPA; and each student with theirs and their number of awards.
WITH brackets(lowest_gpa, label) AS (
    VALUES (3.80, '3.80 - 4.00 (Outstanding)'),
           (3.50, '3.50 - 3.79 (Excellent)'),
           (3.20, '3.20 - 3.49 (Very Good)'),
           (2.80, '2.80 - 3.19 (Good)')
)
SELECT student_id, gpa,
       coalesce((SELECT arg_max(label, lowest_gpa) FROM brackets WHERE lowest_gpa <= gpa), 'Below 2.80')
           AS gpa_bracket,
       (SELECT count(*) FROM {{approved_applications}} a WHERE a.student_id = students.student_id)
           AS awards
FROM students
