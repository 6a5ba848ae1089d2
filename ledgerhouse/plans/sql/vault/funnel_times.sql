,
fd AS (SELECT login_hash_key, min(operation_date) AS fd FROM s_operations WHERE operation_type = 'deposit' GROUP BY login_hash_key),
fo AS (SELECT login_hash_key, min(order_close_date) AS fo FROM s_orders GROUP BY login_hash_key),
gaps AS (
    SELECT l.login_hash_key, u.user_hash_key, u.country,
           CAST(CAST(fd.fd AS DATE) - CAST(u.registration_date AS DATE) AS INTEGER) AS reg_to_deposit_days,
           CAST(coalesce(CAST(fo.fo AS DATE) - CAST(fd.fd AS DATE), 0) AS INTEGER) AS deposit_to_order_days,
           fo.fo IS NOT NULL AS has_order
    FROM s_users u
    JOIN l_user_login l ON u.user_hash_key = l.user_hash_key
    JOIN s_logins sl ON sl.login_hash_key = l.login_hash_key AND sl.account_type = 'real'
    JOIN fd ON fd.login_hash_key = l.login_hash_key
    LEFT JOIN fo ON fo.login_hash_key = l.login_hash_key
    WHERE u.registration_date >= TIMESTAMP '2024-01-02 00:00:00')
SELECT country, CAST(avg(reg_to_deposit_days) AS DOUBLE) AS reg_oper_date,
       CAST(avg(deposit_to_order_days) AS DOUBLE) AS oper_reg_date,
       count(DISTINCT user_hash_key)::BIGINT AS user_count
FROM gaps GROUP BY country
