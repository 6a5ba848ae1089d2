WITH touched AS (
    SELECT DISTINCT user_id FROM tb_operations_source
    WHERE user_id IS NOT NULL AND load_dttm >= TIMESTAMP '2021-02-06 22:00:00'),
new AS (
    SELECT user_id, CAST(operation_date AS DATE) AS operation_date, 'DAY' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IN (SELECT user_id FROM touched) GROUP BY user_id, CAST(operation_date AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS operation_date, 'MONTH' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IN (SELECT user_id FROM touched) GROUP BY user_id, CAST(date_trunc('month', operation_date) AS DATE)),
cur AS (SELECT DISTINCT user_id, operation_date, type, total_amount, update_dttm FROM tb_operations_agg)
SELECT coalesce(n.user_id, c.user_id) AS user_id,
       coalesce(n.operation_date, c.operation_date) AS operation_date,
       coalesce(n.type, c.type) AS type,
       CASE WHEN n.user_id IS NOT NULL THEN n.total_amount ELSE c.total_amount END AS total_amount,
       CASE WHEN n.user_id IS NOT NULL THEN TIMESTAMP '2021-02-07 00:00:00' ELSE c.update_dttm END AS update_dttm
FROM cur c FULL JOIN new n
  ON c.user_id = n.user_id AND c.operation_date = n.operation_date AND c.type = n.type
