WITH u AS (SELECT DISTINCT uid, registration_date, country FROM tb_users),
u_keys AS (SELECT uid FROM u WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) = 1),
u_ok AS (
    SELECT u.* FROM u JOIN u_keys USING (uid)
    WHERE u.registration_date IS NOT NULL AND (u.country IS NULL OR length(u.country) <= 128)),
l AS (SELECT DISTINCT user_uid, login, account_type FROM tb_logins),
l_keys AS (SELECT login FROM l WHERE login IS NOT NULL GROUP BY login HAVING count(*) = 1),
l_ok AS (
    SELECT l.* FROM l JOIN l_keys USING (login)
    WHERE length(l.login) <= 36 AND (l.account_type IS NULL OR length(l.account_type) <= 8)),
o AS (SELECT DISTINCT operation_type, operation_date, login, amount FROM tb_operations),
o_keys AS (
    SELECT login, operation_type, operation_date FROM o
    WHERE login IS NOT NULL AND operation_type IS NOT NULL AND operation_date IS NOT NULL
    GROUP BY login, operation_type, operation_date HAVING count(*) = 1),
o_ok AS (SELECT o.* FROM o JOIN o_keys USING (login, operation_type, operation_date) WHERE length(o.login) <= 36),
r_ok AS (
    SELECT DISTINCT login, order_close_date FROM tb_orders
    WHERE login IS NOT NULL AND order_close_date IS NOT NULL AND length(login) <= 36)
SELECT login, user_uid, CASE WHEN user_uid IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM l_ok WHERE user_uid IS NULL OR user_uid NOT IN (SELECT uid FROM u_ok)
