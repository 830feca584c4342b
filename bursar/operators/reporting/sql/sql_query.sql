-- The default query with its default arguments: silent debtors.
SELECT program, semester, count(DISTINCT student_id) AS student_count, count(*) AS due_count,
       sum(total_payable)::DECIMAL(20,2) AS total_payable
FROM {{overdue_students}} debts
WHERE due_date <= DATE '2025-04-15' - 30
  AND amount_due >= 10000
  AND NOT EXISTS (
      FROM payments WHERE student_id = debts.student_id AND payment_date >= DATE '2025-01-01'
  )
GROUP BY program, semester
