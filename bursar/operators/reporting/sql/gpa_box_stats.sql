WITH quartiles AS (
    SELECT program, count(gpa) AS student_count,
           quantile_cont(gpa::DOUBLE, 0.25)::DECIMAL(5,4) AS gpa_q1,
           quantile_cont(gpa::DOUBLE, 0.5)::DECIMAL(5,4) AS gpa_median,
           quantile_cont(gpa::DOUBLE, 0.75)::DECIMAL(5,4) AS gpa_q3
    FROM students WHERE gpa IS NOT NULL GROUP BY program
), boxes AS (
    SELECT quartiles.*,
           least(min(gpa_q1), min(gpa) FILTER (gpa >= gpa_q1 - 1.5 * (gpa_q3 - gpa_q1))) AS whisker_low,
           greatest(max(gpa_q3), max(gpa) FILTER (gpa <= gpa_q3 + 1.5 * (gpa_q3 - gpa_q1)))
               AS whisker_high
    FROM quartiles JOIN students USING (program) GROUP BY ALL
)
SELECT boxes.*, count(gpa) AS outlier_count,
       coalesce(string_agg(DISTINCT gpa::VARCHAR, ',' ORDER BY gpa::VARCHAR), '') AS outlier_values
FROM boxes
LEFT JOIN students ON students.program = boxes.program AND gpa NOT BETWEEN whisker_low AND whisker_high
GROUP BY ALL
