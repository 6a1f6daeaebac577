SELECT *
FROM punctual_sessions ANTI JOIN non_admin_roster USING (instance, login)
