SELECT 'tb_users' AS table_name, 'duplicate_key' AS rule, 'uid' AS "column", (SELECT count(*) FROM (SELECT uid FROM tb_users WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tb_users' AS table_name, 'not_null' AS rule, 'uid' AS "column", (SELECT count(*) FROM tb_users WHERE uid IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_users' AS table_name, 'not_null' AS rule, 'registration_date' AS "column", (SELECT count(*) FROM tb_users WHERE registration_date IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_users' AS table_name, 'too_long' AS rule, 'country' AS "column", (SELECT count(*) FROM tb_users WHERE length(country) > 128)::BIGINT AS violations
UNION ALL
SELECT 'tb_logins' AS table_name, 'duplicate_key' AS rule, 'login' AS "column", (SELECT count(*) FROM (SELECT login FROM tb_logins WHERE login IS NOT NULL GROUP BY login HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tb_logins' AS table_name, 'not_null' AS rule, 'login' AS "column", (SELECT count(*) FROM tb_logins WHERE login IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_logins' AS table_name, 'too_long' AS rule, 'login' AS "column", (SELECT count(*) FROM tb_logins WHERE length(login) > 64)::BIGINT AS violations
UNION ALL SELECT 'tb_logins' AS table_name, 'too_long' AS rule, 'account_type' AS "column", (SELECT count(*) FROM tb_logins WHERE length(account_type) > 8)::BIGINT AS violations
UNION ALL
SELECT 'tb_operations' AS table_name, 'duplicate_key' AS rule, 'login,operation_type,operation_date' AS "column", (SELECT count(*) FROM (SELECT login, operation_type, operation_date FROM tb_operations WHERE login IS NOT NULL AND operation_type IS NOT NULL AND operation_date IS NOT NULL GROUP BY login, operation_type, operation_date HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tb_operations' AS table_name, 'not_null' AS rule, 'login' AS "column", (SELECT count(*) FROM tb_operations WHERE login IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations' AS table_name, 'not_null' AS rule, 'operation_type' AS "column", (SELECT count(*) FROM tb_operations WHERE operation_type IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations' AS table_name, 'not_null' AS rule, 'operation_date' AS "column", (SELECT count(*) FROM tb_operations WHERE operation_date IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_operations' AS table_name, 'too_long' AS rule, 'operation_type' AS "column", (SELECT count(*) FROM tb_operations WHERE length(operation_type) > 36)::BIGINT AS violations
UNION ALL SELECT 'tb_operations' AS table_name, 'too_long' AS rule, 'login' AS "column", (SELECT count(*) FROM tb_operations WHERE length(login) > 36)::BIGINT AS violations
UNION ALL
SELECT 'tb_orders' AS table_name, 'duplicate_key' AS rule, 'login,order_close_date' AS "column", (SELECT count(*) FROM (SELECT login, order_close_date FROM tb_orders WHERE login IS NOT NULL AND order_close_date IS NOT NULL GROUP BY login, order_close_date HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'tb_orders' AS table_name, 'not_null' AS rule, 'login' AS "column", (SELECT count(*) FROM tb_orders WHERE login IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_orders' AS table_name, 'not_null' AS rule, 'order_close_date' AS "column", (SELECT count(*) FROM tb_orders WHERE order_close_date IS NULL)::BIGINT AS violations
UNION ALL SELECT 'tb_orders' AS table_name, 'too_long' AS rule, 'login' AS "column", (SELECT count(*) FROM tb_orders WHERE length(login) > 36)::BIGINT AS violations
