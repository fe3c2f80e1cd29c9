WITH unfenced AS (
    SELECT DISTINCT
        event_id,
        coalesce(if(
            contains(message, '```'),
            array_to_string(
                [
                    line FOR line IN string_split_regex(message, '\r\n|[\n-\r\x{85}\p{Zl}\p{Zp}]')
                    IF NOT regexp_matches(line, '^[\t\pZ]*```')
                ],
                chr(10)
            ),
            message
        ), '') AS body
    FROM stage_events
    WHERE stage_no = 2
)
SELECT
    event_id,
    regexp_replace(
        if(body ILIKE '%select%', regexp_extract(body, '(?is)select.*'), body),
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]*;?[\t-\r\x{85}\pZ]*$',
        '',
        'g'
    ) AS sql_text,
    body ILIKE '%select%' AS found
FROM unfenced
