SELECT due_id, fined, days_late, run.status,
       if(fined, greatest(dues.late_fine, 25 * days_late), dues.late_fine)::DECIMAL(10,2) AS late_fine,
       run.last_updated
FROM {{apply_late_fines}} run JOIN dues USING (due_id)
