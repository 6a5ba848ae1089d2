SELECT id, operation_type, operation_date, user_id, amount, load_dttm FROM tb_operations_source
