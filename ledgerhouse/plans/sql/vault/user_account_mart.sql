, ops AS (
    SELECT user_hash_key, count(*) FILTER (operation_type = 'deposit') AS deposit_count, sum(amount) FILTER (operation_type = 'deposit') AS deposit_total,
           min(operation_date) FILTER (operation_type = 'deposit') AS first_deposit_date,
           count(*) FILTER (operation_type = 'withdrawal') AS withdrawal_count, sum(amount) FILTER (operation_type = 'withdrawal') AS withdrawal_total
    FROM s_operations JOIN l_user_login USING (login_hash_key) GROUP BY user_hash_key),
ords AS (
    SELECT user_hash_key, count(*) AS order_count, min(order_close_date) AS first_order_date
    FROM s_orders JOIN l_user_login USING (login_hash_key) GROUP BY user_hash_key),
accounts AS (
    SELECT user_hash_key, count(*) AS login_count, count(*) FILTER (account_type = 'real') AS real_login_count
    FROM l_user_login JOIN s_logins USING (login_hash_key) GROUP BY user_hash_key)
SELECT user_hash_key, country, registration_date, coalesce(login_count, 0) AS login_count, coalesce(real_login_count, 0) AS real_login_count,
       coalesce(deposit_count, 0) AS deposit_count, deposit_total::DECIMAL(30,8) AS deposit_total, first_deposit_date,
       coalesce(withdrawal_count, 0) AS withdrawal_count, withdrawal_total::DECIMAL(30,8) AS withdrawal_total,
       coalesce(order_count, 0) AS order_count, first_order_date
FROM s_users LEFT JOIN accounts USING (user_hash_key) LEFT JOIN ops USING (user_hash_key) LEFT JOIN ords USING (user_hash_key)
