SELECT * FROM s_orders
