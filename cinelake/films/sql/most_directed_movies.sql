WITH counted AS (
    SELECT movie_id, name, count(director_id) AS director_count
    FROM movies
    JOIN movies_directors ON movie_id = id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY director_count DESC, movie_id, name NULLS LAST)::INT AS place, *
FROM counted
QUALIFY place <= 10
