SELECT
    instance,
    login,
    replace(instance, '\', '.CORP.EXAMPLE\')
        || if(contains(instance, '\'), ',1433', '.CORP.EXAMPLE,1433') AS canonical_name
FROM (FROM regular_principals UNION SELECT instance, login FROM group_member_logins)
