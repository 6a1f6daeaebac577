WITH fields AS (
    SELECT
        record_id,
        provider_name,
        lower(split_part(line, ':', 1)) AS field_name,
        replace(substr(line, instr(line, ':') + 1), chr(13), '') AS value,
        count(*) OVER (PARTITION BY record_id, field_name) AS occurrences
    FROM lines_of__audit_log
    JOIN (SELECT DISTINCT record_id, provider_name FROM audit_log WHERE windows_event_id = 33205)
        USING (record_id)
    WHERE line_no > 1 AND regexp_matches(line, '^[A-Za-z0-9_]+:')
)
SELECT
    provider_name,
    field_name,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (occurrences > 1) AS repeated_records,
    count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM fields
GROUP BY ALL
