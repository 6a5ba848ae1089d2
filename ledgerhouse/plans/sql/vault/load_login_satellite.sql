SELECT * FROM s_logins
