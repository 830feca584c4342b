WITH owned AS {{dues_with_students}},
worst AS (
    SELECT max(CASE WHEN status IN ('Unpaid', 'Overdue') THEN 3
                    WHEN status = 'Partial' THEN 2
                    WHEN status = 'Paid' THEN 1 END) AS class
    FROM owned GROUP BY student_id
)
SELECT (SELECT count(*) FROM students) AS total_students,
       sum(total_fee)::DECIMAL(20,2) AS total_fees_expected,
       sum(amount_paid)::DECIMAL(20,2) AS total_fees_collected,
       sum(balance)::DECIMAL(20,2) AS total_outstanding,
       sum(late_fine)::DECIMAL(20,2) AS total_fines_charged,
       (100 * total_fees_collected / nullif(total_fees_expected, 0))::DECIMAL(28,10)::DECIMAL(18,2)
           AS collection_rate_pct,
       (SELECT coalesce(sum(awarded_amount), 0)::DECIMAL(20,2)
        FROM {{approved_applications}} SEMI JOIN students USING (student_id))
           AS total_scholarship_awarded,
       (SELECT count(*) FROM worst WHERE class = 1) AS fully_paid_students,
       (SELECT count(*) FROM worst WHERE class = 2) AS partial_students,
       (SELECT count(*) FROM worst WHERE class = 3) AS defaulters
FROM owned
