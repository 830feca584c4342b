-- Each edit that asks for a declared status, once, with that status.
SELECT DISTINCT due_updates.*, asked_status
FROM due_updates
JOIN (VALUES ('Paid'), ('Partial'), ('Unpaid'), ('Overdue')) declared(asked_status)
    ON lower(asked_status) = lower(strip_accents(new_status))
