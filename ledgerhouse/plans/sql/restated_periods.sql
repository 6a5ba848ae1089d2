WITH touched AS (
    SELECT DISTINCT user_id FROM tb_operations_source
    WHERE user_id IS NOT NULL AND load_dttm >= TIMESTAMP '2021-02-06 22:00:00'),
new AS (
    SELECT user_id, CAST(operation_date AS DATE) AS operation_date, 'DAY' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IN (SELECT user_id FROM touched) GROUP BY user_id, CAST(operation_date AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS operation_date, 'MONTH' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM tb_operations_source WHERE user_id IN (SELECT user_id FROM touched) GROUP BY user_id, CAST(date_trunc('month', operation_date) AS DATE)),
cur AS (SELECT DISTINCT user_id, operation_date, type, total_amount, update_dttm FROM tb_operations_agg)
SELECT n.user_id, n.operation_date, n.type, c.total_amount AS old_total, n.total_amount AS new_total,
       CASE WHEN c.user_id IS NULL THEN 'added'
            WHEN c.total_amount IS NOT DISTINCT FROM n.total_amount THEN 'unchanged' ELSE 'changed' END AS change
FROM new n LEFT JOIN cur c ON c.user_id = n.user_id AND c.operation_date = n.operation_date AND c.type = n.type
