WITH decided AS (
    SELECT student_id, (students.semester + 1)::TINYINT AS next_semester, fee_id, total_fee AS price,
           CASE WHEN total_fee IS NULL THEN 'NO_PRICE'
                WHEN EXISTS (FROM dues WHERE dues.student_id = students.student_id
                                         AND dues.fee_id = prices.fee_id) THEN 'ALREADY_BILLED'
                ELSE 'BILLED' END AS outcome
    FROM students
    LEFT JOIN fee_structure prices ON prices.program = students.program
        AND prices.semester = students.semester + 1 AND academic_year = '2025-26'
    WHERE status = 'Active' AND students.semester < 8
)
SELECT student_id, next_semester, fee_id, outcome,
       CASE WHEN outcome = 'BILLED' THEN (SELECT coalesce(max(due_id), 0) FROM dues)
           + row_number() OVER (PARTITION BY outcome ORDER BY student_id) END AS due_id,
       if(outcome = 'BILLED', price, NULL) AS total_fee,
       if(outcome = 'BILLED', DATE '2025-10-10', NULL) AS due_date
FROM decided
