SELECT genre, avg(rank) AS avg_rank
FROM movies_genres
JOIN movies ON id = movie_id
GROUP BY genre
ORDER BY avg_rank DESC NULLS LAST, genre NULLS LAST
LIMIT 1
