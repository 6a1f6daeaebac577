SELECT
    session_date::TIMESTAMP AS batch_time, instance, login, client,
    arg_max(is_threat, review_id) AS label
FROM session_reviews
WHERE is_threat IS NOT NULL
GROUP BY ALL
