WITH types AS (
    SELECT scholarship_type, count(*) AS award_count,
           coalesce(sum(awarded_amount), 0)::DECIMAL(20,2) AS total_awarded
    FROM {{approved_applications}} JOIN scholarships USING (scholarship_id)
    GROUP BY scholarship_type
)
SELECT *,
       CASE WHEN total_awarded > 0
            THEN 100 * total_awarded / (SELECT sum(total_awarded) FROM types WHERE total_awarded > 0)
       END::DECIMAL(28,10)::DECIMAL(4,1) AS share_pct
FROM types
ORDER BY scholarship_type
