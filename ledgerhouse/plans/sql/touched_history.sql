WITH touched AS (
    SELECT DISTINCT user_id FROM tb_operations_source
    WHERE user_id IS NOT NULL AND load_dttm >= TIMESTAMP '2021-02-06 22:00:00')
SELECT * FROM tb_operations_source WHERE user_id IN (SELECT user_id FROM touched)
