WITH answers AS (
    SELECT DISTINCT request_id, scholarship_id, outcome
    FROM {{award_scholarships}} JOIN award_requests USING (request_id)
), events AS (
    SELECT * FROM answers UNION ALL BY NAME SELECT * FROM {{applications_after_awards}}
)
SELECT scholarship_id,
       count(*) FILTER (outcome = 'APPROVED') AS requests_approved,
       count(*) FILTER (outcome = 'REJECTED') AS requests_rejected,
       count(*) FILTER (change_kind = 'INSERTED') AS new_applications,
       count(application_id) AS total_applications,
       count(*) FILTER (status = 'Approved') AS approved,
       coalesce(sum(awarded_amount) FILTER (status = 'Approved'), 0)::DECIMAL(20,2) AS approved_amount
FROM scholarships LEFT JOIN events USING (scholarship_id)
GROUP BY scholarship_id
