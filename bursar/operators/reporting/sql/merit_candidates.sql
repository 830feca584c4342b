-- The merit awards, by the lowest GPA that earns them.
WITH tiers(lowest_gpa, label) AS (
    VALUES (3.80, 'Eligible: VC Merit Award (100%)'),
           (3.50, 'Eligible: Dean List (75%)'),
           (3.20, 'Eligible: Academic Excellence (50%)')
)
SELECT student_id, reg_no, full_name, program, gpa,
       arg_max(label, lowest_gpa) AS scholarship_eligibility
FROM students
ANTI JOIN scholarship_applications USING (student_id)
JOIN tiers ON gpa >= lowest_gpa
GROUP BY ALL
ORDER BY gpa DESC, student_id
