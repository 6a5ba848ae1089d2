WITH reg AS (
    SELECT l.login, min(u.registration_date) AS r
    FROM tb_logins l JOIN tb_users u ON u.uid = l.user_uid
    GROUP BY l.login),
fd AS (SELECT login, min(operation_date) AS d FROM tb_operations WHERE operation_type = 'deposit' GROUP BY login),
bound AS (
    SELECT coalesce(fd.login, reg.login) AS login, coalesce(fd.d, reg.r) AS b
    FROM fd FULL JOIN reg ON fd.login = reg.login),
orders_ok AS (
    SELECT DISTINCT o.login, o.order_close_date FROM tb_orders o JOIN bound ON o.login = bound.login
    WHERE bound.b IS NOT NULL AND o.order_close_date > bound.b)
SELECT login, order_close_date FROM orders_ok
