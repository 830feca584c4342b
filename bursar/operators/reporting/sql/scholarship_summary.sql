SELECT scholarship_id, scholarship_name, scholarship_type, coverage_percent,
       count(application_id) AS total_applications,
       count(*) FILTER (status = 'Approved') AS approved,
       count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'Rejected') AS rejected,
       coalesce(sum(awarded_amount), 0)::DECIMAL(20,2) AS total_awarded
FROM scholarships LEFT JOIN scholarship_applications USING (scholarship_id)
GROUP BY ALL
