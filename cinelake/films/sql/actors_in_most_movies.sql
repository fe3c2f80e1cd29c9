WITH counted AS (
    SELECT actor_id, first_name, last_name, count(DISTINCT movie_id) AS movie_count
    FROM actors
    JOIN cast_roles ON actor_id = id
    WHERE movie_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY movie_count DESC, actor_id, first_name NULLS LAST, last_name NULLS LAST
    )::INT AS place,
    *
FROM counted
QUALIFY place <= 5
