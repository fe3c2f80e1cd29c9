SELECT DISTINCT first_name, last_name
FROM actors
JOIN cast_roles ON actor_id = id
JOIN movies_genres USING (movie_id)
WHERE gender = 'M' AND genre = 'Romance'
