WITH checked AS (
    SELECT application_id, student_id, scholarship_id, awarded_amount,
           (first_bill * coverage_percent * 0.01)::DECIMAL(10,2) AS expected_amount,
           expected_amount IS NOT NULL AND awarded_amount IS DISTINCT FROM expected_amount
               AS AMOUNT_DIFFERS,
           first_bill IS NULL AS NO_DUE,
           gpa < min_gpa_required AS GPA_BELOW_MINIMUM,
           NOT is_active AS INACTIVE_SCHEME,
           sum(coverage_percent) OVER (PARTITION BY student_id) > 100 AS OVER_FULL_COVERAGE
    FROM {{approved_applications}}
    JOIN scholarships USING (scholarship_id)
    JOIN students USING (student_id)
    LEFT JOIN {{first_bills}} USING (student_id)
)
SELECT application_id, finding, student_id, scholarship_id, awarded_amount, expected_amount
FROM checked
UNPIVOT (
    holds FOR finding IN (AMOUNT_DIFFERS, NO_DUE, GPA_BELOW_MINIMUM, INACTIVE_SCHEME, OVER_FULL_COVERAGE)
)
WHERE holds
