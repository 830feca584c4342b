SELECT entry_type, entry_id, student_id, row_number() OVER account AS entry_no, entry_date, amount,
       (sum(amount) OVER account)::DECIMAL(20,2) AS running_balance
FROM {{account_entries}}
WINDOW account AS (PARTITION BY student_id ORDER BY entry_date, entry_type = 'PAYMENT', entry_id)
