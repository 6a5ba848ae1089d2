SELECT s.id,
       s.operation_type AS s_operation_type, t.operation_type AS t_operation_type,
       s.operation_date AS s_operation_date, t.operation_date AS t_operation_date,
       s.user_id AS s_user_id, t.user_id AS t_user_id,
       s.amount AS s_amount, t.amount AS t_amount,
       s.load_dttm AS s_load_dttm, t.load_dttm AS t_load_dttm
FROM tb_operations_source s JOIN tb_operations_target t ON s.id = t.id
