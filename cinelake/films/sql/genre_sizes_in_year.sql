SELECT genre, count(*) AS movie_count, count(*) > avg(count(*)) OVER () AS above_mean
FROM movies
JOIN movies_genres ON movie_id = id
WHERE year = 2000
GROUP BY genre
