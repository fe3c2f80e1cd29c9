SELECT count(rank) AS rated, avg(rank) AS avg_rating
FROM movies_genres
JOIN movies ON id = movie_id
WHERE genre = 'Drama'
