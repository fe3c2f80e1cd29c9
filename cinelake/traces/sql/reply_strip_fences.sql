WITH unfenced AS (
    SELECT DISTINCT
        event_id,
        coalesce(array_to_string(
            [
                line FOR line IN string_split(message, chr(10))
                IF NOT regexp_matches(line, '^[\t-\r\x{85}\pZ]*```')
            ],
            chr(10)
        ), '') AS body
    FROM stage_events
    WHERE stage_no = 2
)
SELECT
    event_id,
    regexp_replace(body, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS sql_text,
    sql_text ILIKE 'select%' AS is_select
FROM unfenced
