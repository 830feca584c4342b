SELECT count(DISTINCT student_id) AS total_students,
       sum(total_fee)::DECIMAL(20,2) AS total_fees_expected,
       sum(amount_paid)::DECIMAL(20,2) AS total_fees_collected,
       sum(balance)::DECIMAL(20,2) AS total_outstanding,
       sum(late_fine)::DECIMAL(20,2) AS total_fines_charged,
       (100 * total_fees_collected / nullif(total_fees_expected, 0))::DECIMAL(28,10)::DECIMAL(18,2)
           AS collection_rate_pct,
       sum(coalesce(awarded_amount, 0))::DECIMAL(20,2) AS total_scholarship_awarded,
       count(*) FILTER (status = 'Paid') AS fully_paid_students,
       count(*) FILTER (status = 'Partial') AS partial_students,
       count(*) FILTER (status IN ('Unpaid', 'Overdue')) AS defaulters
FROM {{student_due_award_combinations}}
