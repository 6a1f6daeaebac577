SELECT
    *,
    row_number() OVER (PARTITION BY login ORDER BY collected_at, record_id) - 1 AS earlier_clients
FROM (
    SELECT DISTINCT ON (login, client) *
    FROM stream_candidate_logins
    ORDER BY collected_at, record_id
)
