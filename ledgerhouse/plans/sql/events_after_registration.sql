WITH reg AS (
    SELECT l.login, min(u.registration_date) AS r
    FROM tb_logins l JOIN tb_users u ON u.uid = l.user_uid
    GROUP BY l.login)
SELECT o.operation_type, o.operation_date, o.login, o.amount
FROM tb_operations o JOIN reg ON o.login = reg.login WHERE o.operation_date > reg.r
