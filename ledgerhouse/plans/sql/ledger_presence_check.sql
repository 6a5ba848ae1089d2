WITH full_rec AS (
    SELECT coalesce(s.id, t.id) AS id,
           CASE WHEN t.id IS NULL THEN 'source_only' WHEN s.id IS NULL THEN 'target_only'
                WHEN s.operation_type IS DISTINCT FROM t.operation_type AND s.operation_type IS NOT NULL AND t.operation_type IS NOT NULL THEN 'differs'
                WHEN s.operation_date <> t.operation_date THEN 'differs'
                WHEN s.amount <> t.amount THEN 'differs'
                ELSE 'equal' END AS status,
           CASE WHEN s.id IS NOT NULL THEN s.operation_type ELSE t.operation_type END AS operation_type,
           CASE WHEN s.id IS NOT NULL THEN s.operation_date ELSE t.operation_date END AS operation_date,
           CASE WHEN s.id IS NOT NULL THEN s.user_id ELSE t.user_id END AS user_id,
           CASE WHEN s.id IS NOT NULL THEN s.amount ELSE t.amount END AS amount,
           CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL THEN CAST(CASE WHEN s.amount IS NULL AND t.amount IS NULL THEN NULL WHEN s.amount IS NULL OR t.amount IS NULL OR s.amount = t.amount THEN 0 WHEN greatest(s.amount, t.amount) = 0 THEN NULL ELSE CAST(CASE WHEN greatest(s.amount, t.amount) < 0 THEN -((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) ELSE ((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) END AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(4,4)) END AS DECIMAL(20,4)) END AS tolerance,
           CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL THEN {'operation_type': CASE WHEN s.operation_type <> t.operation_type THEN [s.operation_type, t.operation_type] END, 'operation_date': CASE WHEN s.operation_date <> t.operation_date THEN [s.operation_date, t.operation_date] END, 'amount': CASE WHEN s.amount <> t.amount THEN [s.amount, t.amount] END} END AS diff,
           TIMESTAMP '2021-02-07 00:00:00' AS load_dttm
    FROM tb_operations_source s FULL JOIN tb_operations_target t ON s.id = t.id)
SELECT id, status AS side, operation_type, operation_date, user_id, amount FROM full_rec
WHERE status IN ('source_only', 'target_only')
