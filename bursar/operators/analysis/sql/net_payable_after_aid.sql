WITH queued AS (
    SELECT *,
           (SELECT coalesce(sum(awarded_amount), 0) FROM {{approved_applications}} awards
            WHERE awards.student_id = dues.student_id AND awarded_amount > 0)
           - sum(balance) OVER (PARTITION BY student_id ORDER BY due_date, due_id) AS surplus
    FROM dues WHERE balance > 0
)
SELECT due_id, student_id, due_date, balance,
       greatest(0, balance + least(0, surplus))::DECIMAL(10,2) AS aid_applied,
       (balance - aid_applied)::DECIMAL(10,2) AS net_payable,
       greatest(0, surplus)::DECIMAL(20,2) AS credit_left
FROM queued
