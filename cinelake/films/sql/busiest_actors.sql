WITH counted AS (
    SELECT actor_id, first_name, last_name, count(role) AS role_count
    FROM actors
    JOIN cast_roles ON actor_id = id
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY role_count DESC, actor_id, first_name NULLS LAST, last_name NULLS LAST
    )::INT AS place,
    *
FROM counted
QUALIFY place <= 10
