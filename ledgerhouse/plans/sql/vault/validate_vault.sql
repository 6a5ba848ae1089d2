SELECT 'h_users' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) FROM (SELECT user_hash_key FROM h_users WHERE user_hash_key IS NOT NULL GROUP BY user_hash_key HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'h_users', 'not_null', ((SELECT count(*) FROM h_users WHERE user_hash_key IS NULL) + (SELECT count(*) FROM h_users WHERE uid IS NULL))::BIGINT
UNION ALL SELECT 'h_users', 'too_long', (0)::BIGINT
UNION ALL SELECT 'h_users', 'orphan', (0)::BIGINT
UNION ALL SELECT 'h_logins' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) FROM (SELECT login_hash_key FROM h_logins WHERE login_hash_key IS NOT NULL GROUP BY login_hash_key HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'h_logins', 'not_null', ((SELECT count(*) FROM h_logins WHERE login_hash_key IS NULL) + (SELECT count(*) FROM h_logins WHERE login IS NULL))::BIGINT
UNION ALL SELECT 'h_logins', 'too_long', ((SELECT count(*) FROM h_logins WHERE length(login) > 36))::BIGINT
UNION ALL SELECT 'h_logins', 'orphan', (0)::BIGINT
UNION ALL SELECT 'l_user_login' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) FROM (SELECT l_hash_key FROM l_user_login WHERE l_hash_key IS NOT NULL GROUP BY l_hash_key HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'l_user_login', 'not_null', ((SELECT count(*) FROM l_user_login WHERE l_hash_key IS NULL))::BIGINT
UNION ALL SELECT 'l_user_login', 'too_long', (0)::BIGINT
UNION ALL SELECT 'l_user_login', 'orphan', ((SELECT count(*) FROM l_user_login x WHERE x.user_hash_key IS NULL OR x.user_hash_key NOT IN (SELECT user_hash_key FROM h_users)) + (SELECT count(*) FROM l_user_login x WHERE x.login_hash_key IS NULL OR x.login_hash_key NOT IN (SELECT login_hash_key FROM h_logins)))::BIGINT
UNION ALL SELECT 's_users' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) FROM (SELECT user_hash_key FROM s_users WHERE user_hash_key IS NOT NULL GROUP BY user_hash_key HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 's_users', 'not_null', ((SELECT count(*) FROM s_users WHERE user_hash_key IS NULL) + (SELECT count(*) FROM s_users WHERE registration_date IS NULL))::BIGINT
UNION ALL SELECT 's_users', 'too_long', ((SELECT count(*) FROM s_users WHERE length(country) > 128))::BIGINT
UNION ALL SELECT 's_users', 'orphan', ((SELECT count(*) FROM s_users x WHERE x.user_hash_key IS NULL OR x.user_hash_key NOT IN (SELECT user_hash_key FROM h_users)))::BIGINT
UNION ALL SELECT 's_logins' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) FROM (SELECT login_hash_key FROM s_logins WHERE login_hash_key IS NOT NULL GROUP BY login_hash_key HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 's_logins', 'not_null', ((SELECT count(*) FROM s_logins WHERE login_hash_key IS NULL))::BIGINT
UNION ALL SELECT 's_logins', 'too_long', ((SELECT count(*) FROM s_logins WHERE length(account_type) > 8))::BIGINT
UNION ALL SELECT 's_logins', 'orphan', ((SELECT count(*) FROM s_logins x WHERE x.login_hash_key IS NULL OR x.login_hash_key NOT IN (SELECT login_hash_key FROM h_logins)))::BIGINT
UNION ALL SELECT 's_operations' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) FROM (SELECT login_hash_key, operation_type, operation_date FROM s_operations WHERE login_hash_key IS NOT NULL AND operation_type IS NOT NULL AND operation_date IS NOT NULL GROUP BY login_hash_key, operation_type, operation_date HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 's_operations', 'not_null', ((SELECT count(*) FROM s_operations WHERE login_hash_key IS NULL) + (SELECT count(*) FROM s_operations WHERE operation_type IS NULL) + (SELECT count(*) FROM s_operations WHERE operation_date IS NULL))::BIGINT
UNION ALL SELECT 's_operations', 'too_long', (0)::BIGINT
UNION ALL SELECT 's_operations', 'orphan', ((SELECT count(*) FROM s_operations x WHERE x.login_hash_key IS NULL OR x.login_hash_key NOT IN (SELECT login_hash_key FROM h_logins)))::BIGINT
UNION ALL SELECT 's_orders' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) FROM (SELECT login_hash_key, order_close_date FROM s_orders WHERE login_hash_key IS NOT NULL AND order_close_date IS NOT NULL GROUP BY login_hash_key, order_close_date HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 's_orders', 'not_null', ((SELECT count(*) FROM s_orders WHERE login_hash_key IS NULL) + (SELECT count(*) FROM s_orders WHERE order_close_date IS NULL))::BIGINT
UNION ALL SELECT 's_orders', 'too_long', (0)::BIGINT
UNION ALL SELECT 's_orders', 'orphan', ((SELECT count(*) FROM s_orders x WHERE x.login_hash_key IS NULL OR x.login_hash_key NOT IN (SELECT login_hash_key FROM h_logins)))::BIGINT
