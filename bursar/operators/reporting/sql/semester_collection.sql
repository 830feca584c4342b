SELECT program, semester, count(DISTINCT student_id) AS students,
       sum(total_fee)::DECIMAL(20,2) AS expected,
       sum(amount_paid)::DECIMAL(20,2) AS collected,
       sum(balance)::DECIMAL(20,2) AS outstanding,
       (100 * collected / nullif(expected, 0))::DECIMAL(28,10)::DECIMAL(18,1) AS collection_pct
FROM {{dues_with_students}}
GROUP BY program, semester
ORDER BY list_position({{declared_programs}}, program), semester
