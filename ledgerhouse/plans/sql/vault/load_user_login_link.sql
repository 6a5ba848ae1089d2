SELECT * FROM l_user_login
