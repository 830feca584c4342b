WITH decided AS (
    SELECT *, count(*) OVER (PARTITION BY student_id, fee_id) > 1 AS is_ambiguous
    FROM dues SEMI JOIN payments USING (student_id, fee_id)
), synced AS (
    SELECT *,
           CASE WHEN is_ambiguous THEN status
                WHEN amount_paid >= total_fee THEN 'Paid'
                WHEN amount_paid > 0 THEN 'Partial'
                ELSE status END AS new_status,
           if(NOT is_ambiguous AND amount_paid >= total_fee, 0.00, late_fine) AS new_fine,
           new_status IS DISTINCT FROM status OR new_fine IS DISTINCT FROM late_fine AS is_changed
    FROM decided
)
SELECT due_id,
       CASE WHEN is_ambiguous THEN 'AMBIGUOUS_DUE' WHEN is_changed THEN 'CHANGED' ELSE 'UNCHANGED' END
           AS outcome,
       amount_paid, new_status AS status, new_fine AS late_fine,
       if(is_changed, TIMESTAMP '2025-04-15', last_updated) AS last_updated
FROM synced
