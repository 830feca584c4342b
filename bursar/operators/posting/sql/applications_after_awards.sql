WITH approved AS (
    SELECT DISTINCT student_id, scholarship_id, awarded_amount AS award
    FROM {{award_scholarships}} JOIN award_requests USING (request_id)
    WHERE outcome = 'APPROVED'
)
SELECT student_id, scholarship_id, application_id, applied_date, status, approved_date,
       awarded_amount, reviewed_by, remarks, 'KEPT' AS change_kind
FROM scholarship_applications ANTI JOIN approved USING (student_id, scholarship_id)
UNION ALL
SELECT student_id, scholarship_id, application_id, applied_date, 'Approved', DATE '2025-04-15',
       award, reviewed_by, remarks, 'UPDATED'
FROM scholarship_applications JOIN approved USING (student_id, scholarship_id)
UNION ALL
SELECT student_id, scholarship_id,
       (SELECT coalesce(max(application_id), 0) FROM scholarship_applications)
           + row_number() OVER (ORDER BY student_id, scholarship_id),
       DATE '2025-04-15', 'Approved', DATE '2025-04-15', award, NULL, NULL, 'INSERTED'
FROM approved ANTI JOIN scholarship_applications USING (student_id, scholarship_id)
