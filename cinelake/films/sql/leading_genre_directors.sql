WITH counted AS (
    SELECT director_id, first_name, last_name, count(*) AS movie_count
    FROM directors
    JOIN movies_directors ON director_id = id
    JOIN movies_genres USING (movie_id)
    WHERE genre = 'Comedy'
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY movie_count DESC, director_id, first_name NULLS LAST, last_name NULLS LAST
    )::INT AS place,
    *
FROM counted
QUALIFY place <= 3
