SELECT department,
       count(DISTINCT student_id) AS total_students,
       sum(total_fee)::DECIMAL(20,2) AS total_expected,
       sum(amount_paid)::DECIMAL(20,2) AS total_collected,
       sum(balance)::DECIMAL(20,2) AS total_outstanding,
       -- Division gives a double; the first cast removes its noise, so that halves round up.
       (100 * total_collected / nullif(total_expected, 0))::DECIMAL(28,10)::DECIMAL(18,2)
           AS collection_rate_pct,
       sum(late_fine)::DECIMAL(20,2) AS total_fines,
       count(*) FILTER (status = 'Paid') AS paid_count,
       count(*) FILTER (status = 'Partial') AS partial_count,
       count(*) FILTER (status IN ('Unpaid', 'Overdue')) AS unpaid_count
FROM {{dues_with_students}}
GROUP BY department
