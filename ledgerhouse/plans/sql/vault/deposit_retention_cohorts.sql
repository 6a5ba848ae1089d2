, deposits AS (
    SELECT user_hash_key, date_trunc('month', registration_date)::DATE AS cohort_month, amount,
           datediff('month', registration_date, operation_date)::INTEGER AS months_since
    FROM s_operations JOIN l_user_login USING (login_hash_key) JOIN s_users USING (user_hash_key) WHERE operation_type = 'deposit'),
cohorts AS (SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*) AS cohort_users FROM s_users GROUP BY 1)
SELECT cohort_month, months_since, any_value(cohort_users) AS cohort_users, count(DISTINCT user_hash_key) AS depositors,
       sum(amount)::DECIMAL(30,8) AS deposit_total
FROM deposits JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since
