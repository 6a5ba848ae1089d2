SELECT login, min(operation_date) AS first_deposit_date
FROM tb_operations WHERE operation_type = 'deposit' GROUP BY login
