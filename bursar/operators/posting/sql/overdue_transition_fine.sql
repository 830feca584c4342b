SELECT update_id, due_id, status AS old_status, dues.late_fine AS old_fine,
       coalesce(status != 'Overdue', false) AS is_transition,
       (DATE '2025-04-15' - due_date)::INTEGER AS days_late,
       CASE WHEN NOT is_transition THEN coalesce(new_late_fine, old_fine)
            WHEN 100 * days_late > old_fine THEN 100 * days_late
            ELSE old_fine END::DECIMAL(10,2) AS late_fine
FROM {{status_edits}} JOIN dues USING (due_id)
WHERE asked_status = 'Overdue'
