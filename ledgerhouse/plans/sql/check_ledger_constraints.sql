SELECT 'tb_operations_source' AS table_name, 'duplicate_key' AS rule, 'id' AS "column", (SELECT count(*) FROM (SELECT id FROM tb_operations_source WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tb_operations_source' AS table_name, 'not_null' AS rule, 'id' AS "column", (SELECT count(*) FROM tb_operations_source WHERE id IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_source' AS table_name, 'too_long' AS rule, 'id' AS "column", (SELECT count(*) FROM tb_operations_source WHERE length(id) <> 36)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_source' AS table_name, 'null_user' AS rule, 'user_id' AS "column", (SELECT count(*) FROM tb_operations_source WHERE user_id IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_source' AS table_name, 'null_amount' AS rule, 'amount' AS "column", (SELECT count(*) FROM tb_operations_source WHERE amount IS NULL)::BIGINT AS violations
UNION ALL
SELECT 'tb_operations_target' AS table_name, 'duplicate_key' AS rule, 'id' AS "column", (SELECT count(*) FROM (SELECT id FROM tb_operations_target WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tb_operations_target' AS table_name, 'not_null' AS rule, 'id' AS "column", (SELECT count(*) FROM tb_operations_target WHERE id IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_target' AS table_name, 'too_long' AS rule, 'id' AS "column", (SELECT count(*) FROM tb_operations_target WHERE length(id) <> 36)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_target' AS table_name, 'null_user' AS rule, 'user_id' AS "column", (SELECT count(*) FROM tb_operations_target WHERE user_id IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_target' AS table_name, 'null_amount' AS rule, 'amount' AS "column", (SELECT count(*) FROM tb_operations_target WHERE amount IS NULL)::BIGINT AS violations
UNION ALL
SELECT 'tb_operations_ods' AS table_name, 'duplicate_key' AS rule, 'id' AS "column", (SELECT count(*) FROM (SELECT id FROM tb_operations_ods WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tb_operations_ods' AS table_name, 'not_null' AS rule, 'id' AS "column", (SELECT count(*) FROM tb_operations_ods WHERE id IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_ods' AS table_name, 'too_long' AS rule, 'id' AS "column", (SELECT count(*) FROM tb_operations_ods WHERE length(id) <> 36)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_ods' AS table_name, 'null_user' AS rule, 'user_id' AS "column", (SELECT count(*) FROM tb_operations_ods WHERE user_id IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations_ods' AS table_name, 'null_amount' AS rule, 'amount' AS "column", (SELECT count(*) FROM tb_operations_ods WHERE amount IS NULL)::BIGINT AS violations
