SELECT s.id, s.amount AS source_amount, t.amount AS target_amount, CAST(CASE WHEN s.amount IS NULL AND t.amount IS NULL THEN NULL WHEN s.amount IS NULL OR t.amount IS NULL OR s.amount = t.amount THEN 0 WHEN greatest(s.amount, t.amount) = 0 THEN NULL ELSE CAST(CASE WHEN greatest(s.amount, t.amount) < 0 THEN -((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) ELSE ((2000000 * CAST((greatest(s.amount, t.amount) - least(s.amount, t.amount)) * 100000000 AS HUGEINT) + CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT)) // (2 * CAST(abs(greatest(s.amount, t.amount)) * 100000000 AS HUGEINT))) END AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(4,4)) END AS DECIMAL(20,4)) AS tolerance
FROM tb_operations_source s JOIN tb_operations_target t ON s.id = t.id
