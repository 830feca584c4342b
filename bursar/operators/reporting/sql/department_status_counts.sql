SELECT department, paid_count, partial_count, unpaid_count,
       paid_count + partial_count + unpaid_count AS total_count
FROM {{department_collection_bands}}
