WITH RECURSIVE links AS (
    SELECT
        *,
        node_kind = 'client'
            AND node_name IN (SELECT client FROM session_reviews WHERE is_threat = 1)
            AS is_confirmed
    FROM shared_use_links
),
scores (step, node_kind, node_name, is_confirmed, score) AS (
    SELECT DISTINCT 0, node_kind, node_name, is_confirmed, is_confirmed::DOUBLE FROM links
    UNION ALL
    SELECT
        step + 1, l.node_kind, l.node_name, l.is_confirmed,
        0.15 * l.is_confirmed::DOUBLE + 0.85 * avg(score)
    FROM links l JOIN scores s ON s.node_kind = other_kind AND s.node_name = other_name
    WHERE step < 10
    GROUP BY step, l.node_kind, l.node_name, l.is_confirmed
)
SELECT * EXCLUDE (step)
FROM scores
WHERE step = 10
