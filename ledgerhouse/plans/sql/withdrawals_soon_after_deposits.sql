SELECT w.id, w.user_id, w.operation_date, w.amount, count(*) AS deposit_count, sum(d.amount)::DECIMAL(30,8) AS deposit_total,
       max(d.operation_date) AS last_deposit_date
FROM tb_operations_source w JOIN tb_operations_source d ON d.user_id = w.user_id
 AND d.operation_date >= w.operation_date - INTERVAL 24 HOUR AND d.operation_date < w.operation_date
WHERE w.operation_type = 'withdrawal' AND d.operation_type = 'deposit'
GROUP BY w.id, w.user_id, w.operation_date, w.amount
