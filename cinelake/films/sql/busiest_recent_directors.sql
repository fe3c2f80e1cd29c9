WITH latest AS (
    SELECT max(year) AS last_year
    FROM movies
    WHERE id IN (SELECT movie_id FROM movies_directors WHERE director_id IS NOT NULL)
),
counted AS (
    SELECT director_id, first_name, last_name, count(DISTINCT movie_id) AS movie_count
    FROM directors
    JOIN movies_directors ON director_id = id
    WHERE movie_id IN (SELECT id FROM movies, latest WHERE last_year - year BETWEEN 0 AND 9)
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY movie_count DESC, director_id, first_name NULLS LAST, last_name NULLS LAST
    )::INT AS place,
    *
FROM counted
QUALIFY place <= 10
