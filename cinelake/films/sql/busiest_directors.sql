WITH counted AS (
    SELECT director_id, first_name, last_name, count(*) AS num_movies
    FROM directors
    JOIN movies_directors ON director_id = id
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY num_movies DESC, director_id, first_name NULLS LAST, last_name NULLS LAST
    )::INT AS place,
    *
FROM counted
QUALIFY place <= 10
