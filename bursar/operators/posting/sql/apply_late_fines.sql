SELECT due_id,
       coalesce(dues.status IN ('Unpaid', 'Partial') AND due_date < DATE '2025-04-15', false) AS fined,
       if(fined, DATE '2025-04-15' - due_date, NULL)::INTEGER AS days_late,
       if(fined, 'Overdue', dues.status) AS status,
       if(100 * days_late > dues.late_fine, 100 * days_late, dues.late_fine)::DECIMAL(10,2) AS late_fine,
       if(fined, TIMESTAMP '2025-04-15', dues.last_updated) AS last_updated
FROM dues
