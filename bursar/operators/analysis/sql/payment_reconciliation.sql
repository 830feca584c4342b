WITH pairs AS (
    SELECT student_id, fee_id,
           coalesce(billed.n, 0) AS due_count, coalesce(received.n, 0) AS payment_count,
           coalesce(billed.paid, 0)::DECIMAL(20,2) AS ledger_paid,
           coalesce(received.paid, 0)::DECIMAL(20,2) AS receipted,
           (ledger_paid - receipted)::DECIMAL(20,2) AS difference
    FROM (SELECT student_id, fee_id, count(*) AS n, sum(amount_paid) AS paid FROM dues GROUP BY ALL) billed
    FULL JOIN (
        SELECT student_id, fee_id, count(*) AS n, sum(amount_paid) AS paid FROM payments GROUP BY ALL
    ) received USING (student_id, fee_id)
)
SELECT *,
       CASE WHEN due_count = 0 THEN 'NO_DUE'
            WHEN payment_count = 0 THEN 'NO_RECEIPTS'
            WHEN difference > 0 THEN 'UNDER_RECEIPTED'
            ELSE 'OVER_RECEIPTED' END AS finding
FROM pairs
WHERE due_count = 0 OR difference != 0
