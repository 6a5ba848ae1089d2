SELECT 'h_users' AS table_name, count(*)::BIGINT AS row_count FROM h_users
UNION ALL SELECT 'h_logins', count(*)::BIGINT FROM h_logins
UNION ALL SELECT 'l_user_login', count(*)::BIGINT FROM l_user_login
UNION ALL SELECT 's_users', count(*)::BIGINT FROM s_users
UNION ALL SELECT 's_logins', count(*)::BIGINT FROM s_logins
UNION ALL SELECT 's_operations', count(*)::BIGINT FROM s_operations
UNION ALL SELECT 's_orders', count(*)::BIGINT FROM s_orders
