WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-02-06 01:00:00', TIMESTAMP '2021-02-07 00:00:00', INTERVAL 1 HOUR)) AS run),
last_run AS (
    SELECT s.user_id, max(r.run) AS run FROM tb_operations_source s
    JOIN runs r ON r.run >= s.load_dttm AND r.run - INTERVAL 2 HOUR <= s.load_dttm
    WHERE s.user_id IS NOT NULL GROUP BY s.user_id),
visible AS (
    SELECT s.*, lr.run FROM tb_operations_source s JOIN last_run lr ON s.user_id = lr.user_id WHERE s.load_dttm <= lr.run),
new AS (
    SELECT user_id, CAST(operation_date AS DATE) AS operation_date, 'DAY' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount, max(run) AS run
    FROM visible GROUP BY 1, 2
    UNION ALL
    SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE), 'MONTH', CAST(sum(amount) AS DECIMAL(30,8)), max(run)
    FROM visible GROUP BY 1, 2),
cur AS (SELECT DISTINCT user_id, operation_date, type, total_amount, update_dttm FROM tb_operations_agg)
SELECT coalesce(n.user_id, c.user_id) AS user_id,
       coalesce(n.operation_date, c.operation_date) AS operation_date,
       coalesce(n.type, c.type) AS type,
       CASE WHEN n.user_id IS NOT NULL THEN n.total_amount ELSE c.total_amount END AS total_amount,
       CASE WHEN n.user_id IS NOT NULL THEN n.run ELSE c.update_dttm END AS update_dttm
FROM cur c FULL JOIN new n
  ON c.user_id = n.user_id AND c.operation_date = n.operation_date AND c.type = n.type
