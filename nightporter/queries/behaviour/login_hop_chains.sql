WITH RECURSIVE parents AS (
    SELECT DISTINCT ON (c.record_id) c.*, p.record_id AS parent_record_id
    FROM distinct_candidates c
    JOIN distinct_candidates p ON p.login = c.login AND split_part(p.instance, '\', 1) = c.client
    WHERE p.logon_time < c.logon_time AND p.logon_time >= c.logon_time - INTERVAL 30 MINUTE
    ORDER BY p.logon_time DESC, p.record_id DESC
),
chains (record_id, root_record_id, origin_client, hops) AS (
    SELECT record_id, record_id, client, 0
    FROM distinct_candidates ANTI JOIN parents USING (record_id)
    UNION ALL
    SELECT parents.record_id, root_record_id, origin_client, hops + 1
    FROM chains JOIN parents ON parent_record_id = chains.record_id
)
SELECT *
FROM parents JOIN chains USING (record_id)
