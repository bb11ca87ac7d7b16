-- The bodies and lines that are strict JSON. DuckDB alone would also let trailing commas, NaN and Infinity pass.
SELECT text
FROM (
    SELECT body AS text FROM queue_messages
    UNION SELECT body FROM chunk_messages
    UNION SELECT body FROM dead_letters
    UNION SELECT line FROM manifest_lines
)
WHERE json_valid(text)
  AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
