SELECT * FROM s_operations
