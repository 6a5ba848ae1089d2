SELECT CAST(s.operation_date AS DATE) AS operation_day, count(*)::BIGINT AS source_rows,
       count(*) FILTER (WHERE t.id IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE t.id IS NOT NULL AND (s.operation_type <> t.operation_type OR s.operation_date <> t.operation_date OR s.amount <> t.amount))::BIGINT AS differing
FROM tb_operations_source s LEFT JOIN tb_operations_target t ON s.id = t.id
GROUP BY CAST(s.operation_date AS DATE)
