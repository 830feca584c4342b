SELECT *,
       row_number() OVER (ORDER BY collection_rate_pct DESC NULLS LAST, department) AS report_position
FROM {{department_summary}}
ORDER BY report_position
