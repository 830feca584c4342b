WITH amounts AS (
    SELECT due_id, student_id, fee_id,
           nullif(dues.total_fee - prices.total_fee, 0) AS PRICE_DIFFERS,
           if(prices.program != students.program, dues.total_fee, NULL) AS OTHER_PROGRAM,
           if(due_id > min(due_id) OVER (PARTITION BY student_id, fee_id), dues.total_fee, NULL)
               AS BILLED_TWICE,
           if(dues.status = 'Paid' AND balance > 0, balance, NULL) AS PAID_WITH_BALANCE,
           if(balance < 0, balance, NULL) AS OVERPAID
    FROM dues
    LEFT JOIN fee_structure prices USING (fee_id)
    LEFT JOIN students USING (student_id)
)
SELECT due_id, finding, student_id, fee_id, amount::DECIMAL(11,2) AS amount
FROM amounts
UNPIVOT (amount FOR finding IN (PRICE_DIFFERS, OTHER_PROGRAM, BILLED_TWICE, PAID_WITH_BALANCE, OVERPAID))
