WITH reg AS (
    SELECT l.login, min(u.registration_date) AS r
    FROM tb_logins l JOIN tb_users u ON u.uid = l.user_uid
    GROUP BY l.login),
s1 AS (SELECT o.operation_type, o.operation_date, o.login, o.amount FROM tb_operations o JOIN reg ON o.login = reg.login WHERE o.operation_date > reg.r),
s1_first AS (SELECT login, min(operation_date) AS m FROM s1 GROUP BY login),
s1_open AS (
    SELECT DISTINCT s1.login FROM s1 JOIN s1_first f ON s1.login = f.login AND s1.operation_date = f.m
    WHERE s1.operation_type = 'deposit'),
s2 AS (SELECT * FROM s1 WHERE login IN (SELECT login FROM s1_open)),
clean_ops AS (
    SELECT operation_type, operation_date, login, min(amount) AS amount FROM s2
    GROUP BY operation_type, operation_date, login),
fd AS (SELECT login, min(operation_date) AS d FROM clean_ops WHERE operation_type = 'deposit' GROUP BY login),
bound AS (
    SELECT coalesce(fd.login, reg.login) AS login, coalesce(fd.d, reg.r) AS b
    FROM fd FULL JOIN reg ON fd.login = reg.login),
orders_ok AS (
    SELECT DISTINCT o.login, o.order_close_date FROM tb_orders o JOIN bound ON o.login = bound.login
    WHERE bound.b IS NOT NULL AND o.order_close_date > bound.b),
u AS (SELECT DISTINCT uid, registration_date, country FROM tb_users),
u_keys AS (SELECT uid FROM u WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) = 1),
u_ok AS (
    SELECT u.* FROM u JOIN u_keys USING (uid)
    WHERE u.registration_date IS NOT NULL AND (u.country IS NULL OR length(u.country) <= 128)),
l AS (SELECT DISTINCT user_uid, login, account_type FROM tb_logins),
l_keys AS (SELECT login FROM l WHERE login IS NOT NULL GROUP BY login HAVING count(*) = 1),
l_ok AS (
    SELECT l.* FROM l JOIN l_keys USING (login)
    WHERE length(l.login) <= 36 AND (l.account_type IS NULL OR length(l.account_type) <= 8)),
o AS (SELECT DISTINCT operation_type, operation_date, login, amount FROM clean_ops),
o_keys AS (
    SELECT login, operation_type, operation_date FROM o
    WHERE login IS NOT NULL AND operation_type IS NOT NULL AND operation_date IS NOT NULL
    GROUP BY login, operation_type, operation_date HAVING count(*) = 1),
o_ok AS (SELECT o.* FROM o JOIN o_keys USING (login, operation_type, operation_date) WHERE length(o.login) <= 36),
r_ok AS (
    SELECT DISTINCT login, order_close_date FROM orders_ok
    WHERE login IS NOT NULL AND order_close_date IS NOT NULL AND length(login) <= 36),
h_users AS (SELECT (substr(md5(uid), 1, 8) || '-' || substr(md5(uid), 9, 4) || '-' || substr(md5(uid), 13, 4) || '-' || substr(md5(uid), 17, 4) || '-' || substr(md5(uid), 21, 12)) AS user_hash_key, uid, TIMESTAMP '2024-04-01 00:00:00' AS load_dttm, 'raw_data.tb_users' AS source FROM u_ok),
h_logins AS (SELECT (substr(md5(login), 1, 8) || '-' || substr(md5(login), 9, 4) || '-' || substr(md5(login), 13, 4) || '-' || substr(md5(login), 17, 4) || '-' || substr(md5(login), 21, 12)) AS login_hash_key, login, TIMESTAMP '2024-04-01 00:00:00' AS load_dttm, 'raw_data.tb_logins' AS source FROM l_ok),
l_user_login AS (
    SELECT (substr(md5(user_uid || login), 1, 8) || '-' || substr(md5(user_uid || login), 9, 4) || '-' || substr(md5(user_uid || login), 13, 4) || '-' || substr(md5(user_uid || login), 17, 4) || '-' || substr(md5(user_uid || login), 21, 12)) AS l_hash_key, (substr(md5(user_uid), 1, 8) || '-' || substr(md5(user_uid), 9, 4) || '-' || substr(md5(user_uid), 13, 4) || '-' || substr(md5(user_uid), 17, 4) || '-' || substr(md5(user_uid), 21, 12)) AS user_hash_key, (substr(md5(login), 1, 8) || '-' || substr(md5(login), 9, 4) || '-' || substr(md5(login), 13, 4) || '-' || substr(md5(login), 17, 4) || '-' || substr(md5(login), 21, 12)) AS login_hash_key,
           TIMESTAMP '2024-04-01 00:00:00' AS load_dttm, 'raw_data.tb_logins' AS source
    FROM l_ok WHERE user_uid IN (SELECT uid FROM u_ok)),
s_users AS (
    SELECT (substr(md5(uid), 1, 8) || '-' || substr(md5(uid), 9, 4) || '-' || substr(md5(uid), 13, 4) || '-' || substr(md5(uid), 17, 4) || '-' || substr(md5(uid), 21, 12)) AS user_hash_key, registration_date, country, 'raw_data.tb_users' AS source,
           TIMESTAMP '2024-04-01 00:00:00' AS load_dttm, TIMESTAMP '2024-04-01 00:00:00' AS update_dttm FROM u_ok),
s_logins AS (
    SELECT (substr(md5(login), 1, 8) || '-' || substr(md5(login), 9, 4) || '-' || substr(md5(login), 13, 4) || '-' || substr(md5(login), 17, 4) || '-' || substr(md5(login), 21, 12)) AS login_hash_key, account_type, 'raw_data.tb_logins' AS source,
           TIMESTAMP '2024-04-01 00:00:00' AS load_dttm, TIMESTAMP '2024-04-01 00:00:00' AS update_dttm FROM l_ok),
s_operations AS (
    SELECT (substr(md5(login), 1, 8) || '-' || substr(md5(login), 9, 4) || '-' || substr(md5(login), 13, 4) || '-' || substr(md5(login), 17, 4) || '-' || substr(md5(login), 21, 12)) AS login_hash_key, operation_type, operation_date, amount, 'raw_data.tb_operations' AS source,
           TIMESTAMP '2024-04-01 00:00:00' AS load_dttm, TIMESTAMP '2024-04-01 00:00:00' AS update_dttm FROM o_ok WHERE login IN (SELECT login FROM l_ok)),
s_orders AS (
    SELECT (substr(md5(login), 1, 8) || '-' || substr(md5(login), 9, 4) || '-' || substr(md5(login), 13, 4) || '-' || substr(md5(login), 17, 4) || '-' || substr(md5(login), 21, 12)) AS login_hash_key, order_close_date, 'raw_data.tb_orders' AS source,
           TIMESTAMP '2024-04-01 00:00:00' AS load_dttm, TIMESTAMP '2024-04-01 00:00:00' AS update_dttm FROM r_ok WHERE login IN (SELECT login FROM l_ok))
SELECT 'h_users' AS table_name, count(*)::BIGINT AS row_count FROM h_users
UNION ALL SELECT 'h_logins', count(*)::BIGINT FROM h_logins
UNION ALL SELECT 'l_user_login', count(*)::BIGINT FROM l_user_login
UNION ALL SELECT 's_users', count(*)::BIGINT FROM s_users
UNION ALL SELECT 's_logins', count(*)::BIGINT FROM s_logins
UNION ALL SELECT 's_operations', count(*)::BIGINT FROM s_operations
UNION ALL SELECT 's_orders', count(*)::BIGINT FROM s_orders
