SELECT user_hash_key, login_hash_key, operation_date, CAST(dep_number AS INTEGER) AS dep_number FROM (
    SELECT l.user_hash_key, o.login_hash_key, o.operation_date,
           row_number() OVER (PARTITION BY l.user_hash_key ORDER BY o.operation_date, o.login_hash_key) AS dep_number
    FROM s_operations o JOIN l_user_login l USING (login_hash_key)
    WHERE o.operation_type = 'deposit')
WHERE dep_number <= 3
