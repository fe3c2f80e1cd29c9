WITH known AS (
    SELECT director_id, genre, max(prob) AS prob
    FROM directors_genres
    WHERE director_id IS NOT NULL AND genre IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT director_id, count(DISTINCT movie_id) AS all_movies FROM movies_directors GROUP BY ALL
),
fresh AS (
    SELECT director_id, genre, count(DISTINCT movie_id) / any_value(all_movies) AS prob
    FROM movies_directors
    JOIN movies_genres USING (movie_id)
    JOIN totals USING (director_id)
    WHERE genre IS NOT NULL
    GROUP BY ALL
)
SELECT
    director_id,
    genre,
    coalesce(fresh.prob, known.prob) AS prob,
    CASE
        WHEN fresh.genre IS NULL THEN 'kept'
        WHEN known.genre IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM known
FULL JOIN fresh USING (director_id, genre)
