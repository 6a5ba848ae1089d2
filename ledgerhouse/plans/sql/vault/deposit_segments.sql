,
dep AS (
    SELECT l.user_hash_key, o.amount FROM s_operations o JOIN l_user_login l USING (login_hash_key)
    WHERE o.operation_type = 'deposit'),
per_user AS (
    SELECT user_hash_key, count(*) AS deposit_count, count(amount) AS n_amounts, sum(amount) AS total
    FROM dep GROUP BY user_hash_key),
stats AS (SELECT p.*, u.country FROM per_user p JOIN s_users u USING (user_hash_key))
SELECT country, count(*)::BIGINT AS user_count,
       sum(CASE WHEN n_amounts > 0 THEN CAST(total >= 1000 * n_amounts AS INTEGER) END)::BIGINT AS user_dep_more_1000_count
FROM stats GROUP BY country
