WITH t AS (
    SELECT user_id, CAST(operation_date AS DATE) AS operation_date, 'DAY' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(operation_date AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS operation_date, 'MONTH' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(date_trunc('month', operation_date) AS DATE))
SELECT user_id, operation_date, type, total_amount, TIMESTAMP '2021-02-07 00:00:00' AS update_dttm FROM t
