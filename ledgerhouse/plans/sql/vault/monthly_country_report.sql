, events AS (
    SELECT user_hash_key, operation_type AS kind, operation_date AS day, amount FROM s_operations JOIN l_user_login USING (login_hash_key)
    WHERE operation_type IN ('deposit', 'withdrawal')
    UNION ALL SELECT user_hash_key, 'order', order_close_date, NULL FROM s_orders JOIN l_user_login USING (login_hash_key)
    UNION ALL SELECT user_hash_key, 'new', registration_date, NULL FROM s_users
    UNION ALL SELECT user_hash_key, 'first', min(operation_date), NULL FROM s_operations JOIN l_user_login USING (login_hash_key)
    WHERE operation_type = 'deposit' GROUP BY user_hash_key)
SELECT date_trunc('month', day)::DATE AS month, country, count(*) FILTER (kind = 'new') AS new_users,
       count(*) FILTER (kind = 'first') AS first_depositors, count(DISTINCT user_hash_key) FILTER (kind = 'deposit') AS depositors,
       sum(amount) FILTER (kind = 'deposit')::DECIMAL(30,8) AS deposit_total, sum(amount) FILTER (kind = 'withdrawal')::DECIMAL(30,8) AS withdrawal_total,
       count(DISTINCT user_hash_key) FILTER (kind = 'order') AS traders
FROM events JOIN s_users USING (user_hash_key) GROUP BY 1, 2
