SELECT * FROM h_users
