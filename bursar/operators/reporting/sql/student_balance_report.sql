SELECT *,
       row_number() OVER (
           ORDER BY outstanding_balance DESC NULLS LAST, student_id, due_id, application_id
       ) AS report_position
FROM {{student_financial_summary}}
ORDER BY report_position
