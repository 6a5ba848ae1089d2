WITH runs AS (
    SELECT unnest(range(TIMESTAMP '2021-02-06 18:00:00', TIMESTAMP '2021-02-07 01:00:00', INTERVAL 1 HOUR)) AS run),
-- Values never change between runs, so a row is published by the first run that sees both of its copies.
published AS (
    SELECT s.*, (SELECT min(run) FROM runs WHERE run >= greatest(s.load_dttm, t.load_dttm)) AS run
    FROM tb_operations_source s JOIN tb_operations_target t USING (id)
    WHERE coalesce(s.operation_type = t.operation_type, true) AND coalesce(s.operation_date = t.operation_date, true)
      AND coalesce(s.amount = t.amount, s.amount IS NOT NULL OR t.amount IS NOT NULL)),
seen AS (SELECT * FROM published WHERE run IS NOT NULL AND user_id IS NOT NULL),
stamps AS (
    SELECT user_id, (SELECT max(r.run) FROM runs r WHERE r.run <= last + INTERVAL 2 HOUR) AS update_dttm
    FROM (SELECT user_id, max(run) AS last FROM seen GROUP BY user_id)),
periods AS (
    SELECT user_id, operation_date::DATE AS operation_date, 'DAY' AS type, amount FROM seen
    UNION ALL
    SELECT user_id, date_trunc('month', operation_date)::DATE, 'MONTH', amount FROM seen)
SELECT user_id, operation_date, type, sum(amount)::DECIMAL(30,8) AS total_amount, any_value(update_dttm) AS update_dttm
FROM periods JOIN stamps USING (user_id) GROUP BY user_id, operation_date, type
