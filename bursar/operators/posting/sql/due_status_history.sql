WITH statuses AS (
    SELECT due_id, status, NULL AS update_id, NULL AS valid_from FROM dues
    UNION ALL
    SELECT due_id, asked_status, update_id, requested_at
    FROM {{status_edits}} SEMI JOIN dues USING (due_id)
), versions AS (
    SELECT * FROM statuses
    QUALIFY update_id IS NULL OR status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY due_id ORDER BY valid_from NULLS FIRST, update_id)
)
SELECT due_id, (row_number() OVER history)::INTEGER AS version_no, status, update_id, valid_from,
       lead(valid_from) OVER history AS valid_to, lead(due_id) OVER history IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY due_id ORDER BY valid_from NULLS FIRST, update_id)
