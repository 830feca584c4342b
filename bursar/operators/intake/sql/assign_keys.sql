SELECT line_id, target_table,
       highest + row_number() OVER (PARTITION BY target_table ORDER BY line_id) AS new_id
FROM load_lines JOIN {{highest_ids}} USING (target_table)
