SELECT request_id,
       CASE WHEN NOT is_known THEN 'UNKNOWN'
            WHEN gpa IS NULL OR gpa < minimum THEN 'REJECTED'
            WHEN award IS NULL THEN 'NO_DUE'
            ELSE 'APPROVED' END AS outcome,
       if(outcome = 'APPROVED', award, NULL) AS awarded_amount,
       CASE outcome
           WHEN 'REJECTED' THEN format('REJECTED: Student GPA ({}) is below minimum required ({}) for {}',
                                       gpa::VARCHAR, minimum::VARCHAR, scholarship_name)
           WHEN 'APPROVED' THEN format('APPROVED: Rs. {} awarded via {}', award::VARCHAR, scholarship_name)
       END AS message
FROM (SELECT *, coalesce(min_gpa_required, 0.00) AS minimum FROM {{award_request_facts}})
