-- Each link between a login and a client, from either end.
SELECT 'login' AS node_kind, login AS node_name, 'client' AS other_kind, client AS other_name
FROM candidate_admin_logins
UNION
SELECT 'client', client, 'login', login
FROM candidate_admin_logins
