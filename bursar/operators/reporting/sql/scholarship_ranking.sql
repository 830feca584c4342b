SELECT *, row_number() OVER (ORDER BY total_awarded DESC, scholarship_id) AS report_position
FROM {{scholarship_summary}}
ORDER BY report_position
