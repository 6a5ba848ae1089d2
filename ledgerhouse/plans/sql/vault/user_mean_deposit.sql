,
dep AS (
    SELECT l.user_hash_key, o.amount FROM s_operations o JOIN l_user_login l USING (login_hash_key)
    WHERE o.operation_type = 'deposit'),
per_user AS (
    SELECT user_hash_key, count(*) AS deposit_count, count(amount) AS n_amounts, sum(amount) AS total
    FROM dep GROUP BY user_hash_key),
stats AS (SELECT p.*, u.country FROM per_user p JOIN s_users u USING (user_hash_key)),
scaled AS (
    SELECT *, CAST(abs(total) * 100000000 AS HUGEINT) AS s FROM stats),
rounded AS (
    SELECT *, CASE WHEN n_amounts > 0 THEN s // n_amounts + CASE WHEN 2 * (s % n_amounts) >= n_amounts THEN 1 ELSE 0 END END AS q
    FROM scaled)
SELECT user_hash_key, country, deposit_count::BIGINT AS deposit_count,
       CAST(CAST(CASE WHEN total < 0 THEN -q ELSE q END AS DECIMAL(28,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(20,8)) AS mean_amount
FROM rounded
