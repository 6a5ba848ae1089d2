SELECT login, min(order_close_date) AS first_order_date FROM tb_orders GROUP BY login
