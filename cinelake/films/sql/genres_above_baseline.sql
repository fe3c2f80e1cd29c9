WITH means AS (
    SELECT genre, avg(rank) AS avg_rank
    FROM movies_genres
    JOIN movies ON id = movie_id
    GROUP BY genre
)
SELECT genre, avg_rank
FROM means
WHERE avg_rank > (SELECT avg_rank FROM means WHERE genre = 'Action')
