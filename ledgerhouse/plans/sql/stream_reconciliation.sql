WITH latest AS (
    SELECT max(load_dttm) AS t FROM (SELECT load_dttm FROM tb_operations_source UNION ALL SELECT load_dttm FROM tb_operations_target))
SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'source_only' WHEN s.id IS NULL THEN 'target_only'
            WHEN coalesce(s.operation_type = t.operation_type, true) AND coalesce(s.operation_date = t.operation_date, true)
             AND coalesce(s.amount = t.amount, s.amount IS NOT NULL OR t.amount IS NOT NULL) THEN 'published' ELSE 'held' END AS status,
       CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL
            THEN greatest(s.load_dttm, t.load_dttm) > least(s.load_dttm, t.load_dttm) + INTERVAL 24 HOUR
            ELSE latest.t > coalesce(s.load_dttm, t.load_dttm) + INTERVAL 24 HOUR END AS overdue
FROM tb_operations_source s FULL JOIN tb_operations_target t USING (id), latest
