WITH rec AS (
    SELECT s.id, s.operation_type, s.operation_date, s.user_id, s.amount,
           CAST(CASE WHEN s.amount IS NULL AND t.amount IS NULL THEN NULL WHEN s.amount IS NULL OR t.amount IS NULL OR s.amount = t.amount THEN 0 WHEN greatest(s.amount, t.amount) = 0 THEN NULL ELSE CAST(CASE WHEN greatest(s.amount, t.amount) < 0 THEN -((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) ELSE ((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) END AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(4,4)) END AS DECIMAL(20,4)) AS tolerance,
           {'operation_type': CASE WHEN s.operation_type <> t.operation_type THEN [s.operation_type, t.operation_type] END, 'operation_date': CASE WHEN s.operation_date <> t.operation_date THEN [s.operation_date, t.operation_date] END, 'amount': CASE WHEN s.amount <> t.amount THEN [s.amount, t.amount] END} AS diff,
           TIMESTAMP '2021-02-07 00:00:00' AS load_dttm
    FROM tb_operations_source s JOIN tb_operations_target t ON s.id = t.id),
pub AS (
    SELECT id, operation_type, operation_date, user_id, amount, TIMESTAMP '2021-02-07 00:00:00' AS load_dttm FROM rec
    WHERE (diff.operation_type IS NULL AND diff.operation_date IS NULL AND diff.amount IS NULL) AND tolerance IS NOT NULL AND tolerance < 0.4
      AND id NOT IN (SELECT id FROM tb_operations_ods)),
store AS (
    SELECT id, operation_type, operation_date, user_id, amount, load_dttm FROM tb_operations_ods
    UNION ALL SELECT * FROM pub),
touched AS (SELECT DISTINCT user_id FROM store WHERE user_id IS NOT NULL AND load_dttm >= TIMESTAMP '2021-02-06 22:00:00'),
new AS (
    SELECT user_id, CAST(operation_date AS DATE) AS operation_date, 'DAY' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM store WHERE user_id IN (SELECT user_id FROM touched) GROUP BY user_id, CAST(operation_date AS DATE)
    UNION ALL SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS operation_date, 'MONTH' AS type, CAST(sum(amount) AS DECIMAL(30,8)) AS total_amount FROM store WHERE user_id IN (SELECT user_id FROM touched) GROUP BY user_id, CAST(date_trunc('month', operation_date) AS DATE)),
cur AS (SELECT DISTINCT user_id, operation_date, type, total_amount, update_dttm FROM tb_operations_agg)
SELECT coalesce(n.user_id, c.user_id) AS user_id,
       coalesce(n.operation_date, c.operation_date) AS operation_date,
       coalesce(n.type, c.type) AS type,
       CASE WHEN n.user_id IS NOT NULL THEN n.total_amount ELSE c.total_amount END AS total_amount,
       CASE WHEN n.user_id IS NOT NULL THEN TIMESTAMP '2021-02-07 00:00:00' ELSE c.update_dttm END AS update_dttm
FROM cur c FULL JOIN new n
  ON c.user_id = n.user_id AND c.operation_date = n.operation_date AND c.type = n.type
