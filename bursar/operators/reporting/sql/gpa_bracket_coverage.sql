SELECT gpa_bracket, count(*) AS total_students, count(*) FILTER (awards > 0) AS on_scholarship,
       (100 * on_scholarship / total_students)::DECIMAL(28,10)::DECIMAL(4,1)
           AS scholarship_coverage_pct,
       avg(gpa)::DECIMAL(28,12)::DECIMAL(3,2) AS avg_gpa
FROM (SELECT *, unnest(range(greatest(awards, 1))) FROM {{students_by_gpa_bracket}})
GROUP BY gpa_bracket
ORDER BY avg_gpa DESC NULLS LAST
