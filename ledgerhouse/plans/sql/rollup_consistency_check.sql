WITH cur AS (SELECT DISTINCT user_id, operation_date, type, total_amount, update_dttm FROM tb_operations_agg),
m AS (SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS month, CAST(sum(total_amount) AS DECIMAL(30,8)) AS month_total
      FROM cur WHERE type = 'MONTH' GROUP BY 1, 2),
d AS (SELECT user_id, CAST(date_trunc('month', operation_date) AS DATE) AS month, sum(total_amount) AS day_sum, count(*) AS day_rows
      FROM cur WHERE type = 'DAY' GROUP BY 1, 2)
SELECT coalesce(m.user_id, d.user_id) AS user_id, coalesce(m.month, d.month) AS month, m.month_total,
       CAST(d.day_sum AS DECIMAL(38,8)) AS day_sum, coalesce(d.day_rows, 0)::BIGINT AS day_rows
FROM m FULL JOIN d ON m.user_id = d.user_id AND m.month = d.month
WHERE m.month_total IS DISTINCT FROM d.day_sum
