SELECT coalesce(unit, 'ALL') AS department, coalesce(billed_year, 'ALL') AS academic_year,
       coalesce(shown_status, 'ALL') AS status,
       count(*) AS due_count, count(DISTINCT student_id) AS student_count,
       coalesce(sum(total_fee), 0)::DECIMAL(20,2) AS total_expected,
       coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS total_collected,
       coalesce(sum(balance), 0)::DECIMAL(20,2) AS total_outstanding,
       coalesce(sum(late_fine), 0)::DECIMAL(20,2) AS total_fines
FROM (
    SELECT owned.*, department AS unit, academic_year AS billed_year,
           coalesce(status, 'Unknown') AS shown_status
    FROM {{dues_with_students}} owned JOIN fee_structure USING (fee_id)
)
GROUP BY CUBE (unit, billed_year, shown_status)
HAVING count(*) > 0
