SELECT DISTINCT 'user' AS kind, uid AS business_key, (substr(md5(uid), 1, 8) || '-' || substr(md5(uid), 9, 4) || '-' || substr(md5(uid), 13, 4) || '-' || substr(md5(uid), 17, 4) || '-' || substr(md5(uid), 21, 12)) AS hash_key FROM tb_users WHERE uid IS NOT NULL
UNION
SELECT DISTINCT 'login', login, (substr(md5(login), 1, 8) || '-' || substr(md5(login), 9, 4) || '-' || substr(md5(login), 13, 4) || '-' || substr(md5(login), 17, 4) || '-' || substr(md5(login), 21, 12)) FROM tb_logins WHERE login IS NOT NULL
