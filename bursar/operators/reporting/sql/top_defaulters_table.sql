SELECT due_id, row_number() OVER (ORDER BY balance DESC, due_id) AS report_position, reg_no,
       left(full_name, 20) AS short_name, replace(program, 'BS ', '') AS short_program, semester,
       format('Rs.{:,}', round_even(balance, 0)::BIGINT) AS amount_due,
       format('Rs.{:,}', round_even(owing.late_fine, 0)::BIGINT) AS late_fine,
       format('Rs.{:,}', round_even(balance + owing.late_fine, 0)::BIGINT) AS total_payable,
       status
FROM {{dues_with_students}} owing
WHERE balance > 0
ORDER BY report_position LIMIT 15
