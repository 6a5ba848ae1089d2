WITH agreeing AS (
    SELECT s.* FROM tb_operations_source s JOIN tb_operations_target t USING (id)
    WHERE coalesce(s.operation_type = t.operation_type, true) AND coalesce(s.operation_date = t.operation_date, true)
      -- Two NULL amounts have no gap to measure and are never published; one NULL counts as no difference.
      AND coalesce(s.amount = t.amount, s.amount IS NOT NULL OR t.amount IS NOT NULL)),
changed AS (
    SELECT a.* FROM agreeing a JOIN tb_operations_ods o USING (id)
    WHERE a.operation_type IS DISTINCT FROM o.operation_type OR a.operation_date IS DISTINCT FROM o.operation_date
       OR a.user_id IS DISTINCT FROM o.user_id OR a.amount IS DISTINCT FROM o.amount)
SELECT id, operation_type, operation_date, user_id, amount, TIMESTAMP '2021-02-07 00:00:00' AS load_dttm FROM changed
UNION ALL
SELECT * FROM tb_operations_ods WHERE id NOT IN (SELECT id FROM changed)
