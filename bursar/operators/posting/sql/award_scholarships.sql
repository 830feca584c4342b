SELECT request_id,
       CASE WHEN NOT is_known THEN 'UNKNOWN'
            WHEN gpa < min_gpa_required THEN 'REJECTED'
            ELSE 'APPROVED' END AS outcome,
       if(outcome = 'APPROVED', award, NULL) AS awarded_amount,
       CASE outcome
           WHEN 'REJECTED' THEN format('REJECTED: Student GPA ({}) is below minimum required ({}) for {}',
                                       gpa::VARCHAR, min_gpa_required::VARCHAR, scholarship_name)
           WHEN 'APPROVED' THEN format('APPROVED: Rs. {} awarded via {}', award::VARCHAR, scholarship_name)
       END AS message
FROM {{award_request_facts}}
