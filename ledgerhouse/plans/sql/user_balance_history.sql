WITH daily AS (
    SELECT user_id, CAST(operation_date AS DATE) AS operation_day,
           CAST(coalesce(sum(CASE WHEN operation_type = 'deposit' THEN amount END), 0) AS DECIMAL(30,8)) AS deposits,
           CAST(coalesce(sum(CASE WHEN operation_type = 'withdrawal' THEN amount END), 0) AS DECIMAL(30,8)) AS withdrawals
    FROM tb_operations_source WHERE user_id IS NOT NULL
    GROUP BY user_id, CAST(operation_date AS DATE))
SELECT user_id, operation_day, deposits, withdrawals, CAST(deposits - withdrawals AS DECIMAL(30,8)) AS net_amount,
       CAST(sum(deposits - withdrawals) OVER (PARTITION BY user_id ORDER BY operation_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)) AS balance
FROM daily
