-- No shortest route is longer than its instance has groups, which ends the walk along cycles.
WITH RECURSIVE routes (instance, group_name, member_name, depth, longest) AS (
    SELECT upper(server_name), upper(principal_name), upper(principal_name), 0, longest
    FROM server_principals
    JOIN (SELECT instance, count(DISTINCT group_name) AS longest FROM resolved_members GROUP BY ALL)
        ON instance = upper(server_name)
    WHERE principal_type = 'G'
    UNION
    SELECT r.instance, r.group_name, m.login, depth + 1, longest
    FROM routes r
    JOIN resolved_members m ON m.instance = r.instance AND m.group_name = r.member_name
    WHERE depth < longest
)
SELECT instance, group_name, member_name, min(depth) AS depth
FROM routes
WHERE member_name <> group_name
GROUP BY ALL
