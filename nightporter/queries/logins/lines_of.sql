-- The numbered lines of every record's message.
SELECT record_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT DISTINCT record_id, string_split(message, chr(10)) AS lines FROM $input)
