WITH first_at AS (SELECT login, min(operation_date) AS m FROM tb_operations GROUP BY login),
opening AS (
    SELECT DISTINCT o.login FROM tb_operations o JOIN first_at f ON o.login = f.login AND o.operation_date = f.m
    WHERE o.operation_type = 'deposit')
SELECT operation_type, operation_date, login, amount FROM tb_operations WHERE login IN (SELECT login FROM opening)
