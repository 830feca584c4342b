SELECT * EXCLUDE (status) FROM scholarship_applications WHERE status = 'Approved'
