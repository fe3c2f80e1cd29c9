WITH parsed AS (
    SELECT DISTINCT event_id, if(json_valid(message), message, NULL)::JSON AS plan
    FROM stage_events
    WHERE stage_no = 1
),
named AS (
    SELECT event_id, unnest(plan ->> '$.tables[*]') AS table_name
    FROM parsed
    WHERE json_type(plan, '$.join_paths') = 'VARCHAR'
        AND json_type(plan, '$.conditions') = 'VARCHAR'
        AND list_distinct(json_type(plan, '$.tables[*]')) = ['VARCHAR']
)
SELECT
    table_name,
    count(DISTINCT event_id) AS plans,
    table_name IN (
        'movies', 'actors', 'directors', 'movies_genres', 'movies_directors', 'cast_roles',
        'directors_genres'
    ) AS known
FROM named
GROUP BY table_name
