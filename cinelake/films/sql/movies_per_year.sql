SELECT year, count(id) AS movie_count, count(id) > 1000 AS is_busy
FROM movies
GROUP BY year
