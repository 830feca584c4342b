SELECT due_id, reg_no, full_name, program, semester, balance AS outstanding_balance, late_fine,
       balance + late_fine AS total_payable, due_date,
       (DATE '2025-04-15' - due_date)::INTEGER AS days_overdue,
       rank() OVER (ORDER BY balance DESC) AS defaulter_rank
FROM {{dues_with_students}}
WHERE balance > 0
ORDER BY defaulter_rank, due_id LIMIT 10
