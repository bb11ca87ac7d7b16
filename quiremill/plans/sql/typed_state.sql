SELECT * REPLACE (
    CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?Z')
        THEN try_cast(last_updated AS TIMESTAMPTZ) END AS last_updated
)
FROM file_state
