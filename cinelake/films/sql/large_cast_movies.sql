SELECT movie_id, name, count(actor_id) AS cast_size
FROM movies
JOIN cast_roles ON movie_id = id
GROUP BY ALL
HAVING cast_size > 50
