SELECT DISTINCT *
FROM candidate_admin_logins
