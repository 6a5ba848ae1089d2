SELECT 'duplicate_key' AS rule, (SELECT count(*) FROM (
    SELECT user_id, operation_date, type FROM tb_operations_agg
    WHERE user_id IS NOT NULL AND operation_date IS NOT NULL AND type IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'not_null', (SELECT count(*) FROM tb_operations_agg WHERE user_id IS NULL OR operation_date IS NULL OR type IS NULL)::BIGINT
UNION ALL SELECT 'other_grain', (SELECT count(*) FROM tb_operations_agg WHERE type IS NULL OR type NOT IN ('DAY', 'MONTH'))::BIGINT
UNION ALL SELECT 'misaligned', (SELECT count(*) FROM tb_operations_agg WHERE type = 'MONTH' AND day(operation_date) <> 1)::BIGINT
