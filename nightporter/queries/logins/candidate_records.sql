SELECT *
FROM personal_logins ANTI JOIN non_admin_roster USING (instance, login)
