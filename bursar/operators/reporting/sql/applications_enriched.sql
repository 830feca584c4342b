SELECT scholarship_applications.*, scholarship_type, scholarship_name, coverage_percent
FROM scholarship_applications JOIN scholarships USING (scholarship_id)
