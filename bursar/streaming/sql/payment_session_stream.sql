WITH attempts AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY student_id ORDER BY requested_at)
                  > INTERVAL 30 MINUTE AS follows_pause
    FROM (SELECT DISTINCT * FROM payment_requests WHERE student_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY student_id ORDER BY requested_at)
                  AS session_no
    FROM attempts
)
SELECT student_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS request_count, coalesce(sum(amount), 0)::DECIMAL(20,2) AS requested_amount
FROM numbered
GROUP BY student_id, session_no
