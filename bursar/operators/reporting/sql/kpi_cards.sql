WITH figures AS (
    SELECT (SELECT count(*) FROM students) AS total_students,
           coalesce(sum(total_fee), 0)::DECIMAL(20,2) AS total_expected,
           coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS total_collected,
           coalesce(sum(balance), 0)::DECIMAL(20,2) AS total_outstanding,
           coalesce(sum(late_fine), 0)::DECIMAL(20,2) AS total_fines,
           (SELECT coalesce(sum(total_awarded), 0)::DECIMAL(20,2) FROM {{awards_by_type}})
               AS total_awarded,
           (100 * total_collected / nullif(total_expected, 0))::DECIMAL(28,10)::DECIMAL(18,1)
               AS collection_rate_pct
    FROM dues
)
SELECT *,
       total_students::VARCHAR AS students_text,
       format('Rs. {:,}', round_even(total_expected, 0)::BIGINT) AS expected_text,
       format('Rs. {:,}', round_even(total_collected, 0)::BIGINT) AS collected_text,
       format('Rs. {:,}', round_even(total_outstanding, 0)::BIGINT) AS outstanding_text,
       collection_rate_pct || '%' AS rate_text,
       format('Rs. {:,}', round_even(total_awarded, 0)::BIGINT) AS awarded_text
FROM figures
