WITH entries AS (
    SELECT *, date_trunc('month', entry_date) AS entry_month
    FROM {{account_entries}} SEMI JOIN students USING (student_id)
), student_months AS (
    SELECT student_id, department,
           unnest((SELECT generate_series(min(entry_month), max(entry_month), INTERVAL 1 MONTH)
                   FROM entries)) AS month_start
    FROM students
), positions AS (
    SELECT department, m.student_id, month_start, sum(amount) AS owed,
           sum(amount) FILTER (entry_month = month_start AND entry_type = 'CHARGE') AS charged,
           sum(-amount) FILTER (entry_month = month_start AND entry_type = 'PAYMENT') AS credited
    FROM student_months m
    LEFT JOIN entries ON entries.student_id = m.student_id AND entry_month <= month_start
    GROUP BY ALL
)
SELECT department, strftime(month_start, '%Y-%m') AS ledger_month,
       coalesce(sum(charged), 0)::DECIMAL(20,2) AS billed,
       coalesce(sum(credited), 0)::DECIMAL(20,2) AS collected,
       count(*) FILTER (owed > 0) AS students_owing,
       coalesce(sum(owed) FILTER (owed > 0), 0)::DECIMAL(20,2) AS receivable
FROM positions
GROUP BY ALL
