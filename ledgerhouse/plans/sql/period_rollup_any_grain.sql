SELECT user_id, CAST(operation_date AS DATE) AS operation_date, 'DAY' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount, count(*)::BIGINT AS row_count FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(operation_date AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('week', operation_date) AS DATE) AS operation_date, 'WEEK' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount, count(*)::BIGINT AS row_count FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(date_trunc('week', operation_date) AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS operation_date, 'MONTH' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount, count(*)::BIGINT AS row_count FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(date_trunc('month', operation_date) AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('quarter', operation_date) AS DATE) AS operation_date, 'QUARTER' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount, count(*)::BIGINT AS row_count FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(date_trunc('quarter', operation_date) AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('year', operation_date) AS DATE) AS operation_date, 'YEAR' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount, count(*)::BIGINT AS row_count FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(date_trunc('year', operation_date) AS DATE)
