WITH cur AS (SELECT DISTINCT user_id, operation_date, type, total_amount, update_dttm FROM tb_operations_agg),
fresh AS (
    SELECT user_id, CAST(operation_date AS DATE) AS operation_date, 'DAY' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(operation_date AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS operation_date, 'MONTH' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IS NOT NULL GROUP BY user_id, CAST(date_trunc('month', operation_date) AS DATE)),
stored AS (SELECT * FROM cur WHERE type IN ('DAY', 'MONTH'))
SELECT coalesce(s.user_id, f.user_id) AS user_id, coalesce(s.operation_date, f.operation_date) AS operation_date,
       coalesce(s.type, f.type) AS type, s.total_amount AS stored_total, f.total_amount AS ledger_total,
       CASE WHEN s.user_id IS NULL THEN 'missing' WHEN f.user_id IS NULL THEN 'extra' ELSE 'stale' END AS status
FROM stored s FULL JOIN fresh f ON s.user_id = f.user_id AND s.operation_date = f.operation_date AND s.type = f.type
WHERE s.user_id IS NULL OR f.user_id IS NULL OR s.total_amount IS DISTINCT FROM f.total_amount
