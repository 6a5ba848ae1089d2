, accounts AS (SELECT user_hash_key, login_hash_key FROM l_user_login JOIN s_logins USING (login_hash_key) WHERE account_type = 'real'),
firsts AS (SELECT login_hash_key, min(operation_date) AS first FROM s_operations WHERE operation_type = 'deposit' GROUP BY login_hash_key),
traders AS (
    SELECT user_hash_key FROM accounts JOIN firsts USING (login_hash_key) JOIN s_orders USING (login_hash_key) WHERE order_close_date > first)
SELECT country, count(*) AS registered,
       count(*) FILTER (user_hash_key IN (SELECT user_hash_key FROM accounts)) AS with_account,
       count(*) FILTER (user_hash_key IN (SELECT user_hash_key FROM accounts JOIN firsts USING (login_hash_key))) AS deposited,
       count(*) FILTER (user_hash_key IN (SELECT user_hash_key FROM traders)) AS traded
FROM s_users GROUP BY country
