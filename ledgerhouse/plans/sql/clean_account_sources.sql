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
    GROUP BY operation_type, operation_date, login)
SELECT * FROM clean_ops
