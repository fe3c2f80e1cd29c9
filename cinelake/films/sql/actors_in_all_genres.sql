SELECT actor_id
FROM cast_roles
JOIN movies_genres USING (movie_id)
WHERE actor_id IN (SELECT id FROM actors)
GROUP BY actor_id
HAVING bool_or(genre = 'Action') AND bool_or(genre = 'Sci-Fi')
