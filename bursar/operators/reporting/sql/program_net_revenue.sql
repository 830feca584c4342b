SELECT program,
       sum(total_fee)::DECIMAL(20,2) AS total_fee_billed,
       sum(amount_paid)::DECIMAL(20,2) AS fee_collected,
       coalesce(sum(awarded_amount), 0)::DECIMAL(20,2) AS scholarship_awarded,
       (total_fee_billed - scholarship_awarded)::DECIMAL(20,2) AS net_revenue,
       (100 * scholarship_awarded / nullif(total_fee_billed, 0))::DECIMAL(28,10)::DECIMAL(18,2)
           AS scholarship_pct_of_fees
FROM {{student_due_award_combinations}}
WHERE due_id IS NOT NULL
GROUP BY program
