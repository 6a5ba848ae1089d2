SELECT operation_type, operation_date, login, min(amount) AS amount
FROM tb_operations GROUP BY operation_type, operation_date, login
