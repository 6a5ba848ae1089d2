WITH rec AS (
    SELECT s.id, s.operation_type, s.operation_date, s.user_id, s.amount,
           CAST(CASE WHEN s.amount IS NULL AND t.amount IS NULL THEN NULL WHEN s.amount IS NULL OR t.amount IS NULL OR s.amount = t.amount THEN 0 WHEN greatest(s.amount, t.amount) = 0 THEN NULL ELSE CAST(CASE WHEN greatest(s.amount, t.amount) < 0 THEN -((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) ELSE ((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) END AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(4,4)) END AS DECIMAL(20,4)) AS tolerance,
           {'operation_type': CASE WHEN s.operation_type <> t.operation_type THEN [s.operation_type, t.operation_type] END, 'operation_date': CASE WHEN s.operation_date <> t.operation_date THEN [s.operation_date, t.operation_date] END, 'amount': CASE WHEN s.amount <> t.amount THEN [s.amount, t.amount] END} AS diff,
           TIMESTAMP '2021-02-07 00:00:00' AS load_dttm
    FROM tb_operations_source s JOIN tb_operations_target t ON s.id = t.id)
SELECT id, diff,
       list_filter([CASE WHEN diff.operation_type IS NOT NULL THEN 'operation_type' END,
                    CASE WHEN diff.operation_date IS NOT NULL THEN 'operation_date' END,
                    CASE WHEN diff.amount IS NOT NULL THEN 'amount' END], lambda x: x IS NOT NULL) AS differing_fields
FROM rec WHERE NOT (diff.operation_type IS NULL AND diff.operation_date IS NULL AND diff.amount IS NULL)
