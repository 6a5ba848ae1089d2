WITH u AS (SELECT DISTINCT if(registration_date < TIMESTAMP '2024-03-01', 1, 2) AS load, * FROM tb_users),
users AS (
    SELECT load, uid, any_value(registration_date) AS registration_date, any_value(country) AS country FROM u
    WHERE uid IS NOT NULL GROUP BY load, uid
    HAVING count(*) = 1 AND count(registration_date) = 1 AND coalesce(max(length(country)), 0) <= 128),
hub AS (SELECT uid, min(load) AS load FROM users GROUP BY uid),
l AS (SELECT DISTINCT * FROM tb_logins),
logins AS (
    SELECT login, any_value(user_uid) AS user_uid FROM l WHERE length(login) <= 36 GROUP BY login
    HAVING count(*) = 1 AND coalesce(max(length(account_type)), 0) <= 8),
o AS (SELECT DISTINCT * FROM tb_operations),
operations AS (
    SELECT if(operation_date < TIMESTAMP '2024-03-01', 1, 2) AS load FROM o WHERE login IN (SELECT login FROM logins)
    AND operation_type IS NOT NULL AND operation_date IS NOT NULL GROUP BY login, operation_type, operation_date HAVING count(*) = 1),
orders AS (
    SELECT if(order_close_date < TIMESTAMP '2024-03-01', 1, 2) AS load
    FROM (SELECT DISTINCT * FROM tb_orders WHERE order_close_date IS NOT NULL AND login IN (SELECT login FROM logins))),
added AS (
    SELECT 'h_users' AS table_name, load FROM hub UNION ALL SELECT 's_users', load FROM hub
    UNION ALL SELECT 'h_logins', 1 FROM logins UNION ALL SELECT 's_logins', 1 FROM logins
    UNION ALL SELECT 'l_user_login', hub.load FROM logins JOIN hub ON user_uid = uid
    UNION ALL SELECT 's_operations', load FROM operations UNION ALL SELECT 's_orders', load FROM orders),
loads AS (
    SELECT unnest(['h_users', 'h_logins', 'l_user_login', 's_users', 's_logins', 's_operations', 's_orders']) AS table_name, load
    FROM (VALUES (1), (2)) t(load)),
changed AS (
    SELECT count(*) AS n FROM users a JOIN users b USING (uid) WHERE a.load = 1 AND b.load = 2
    AND (a.registration_date IS DISTINCT FROM b.registration_date OR a.country IS DISTINCT FROM b.country))
SELECT table_name, if(load = 1, TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01') AS load_dttm,
       (SELECT count(*) FROM added a WHERE a.table_name = loads.table_name AND a.load = loads.load) AS added,
       if(table_name = 's_users' AND load = 2, (SELECT n FROM changed), 0)::BIGINT AS updated
FROM loads
