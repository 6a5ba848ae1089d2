SELECT * FROM h_logins
