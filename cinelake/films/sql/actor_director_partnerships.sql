SELECT actor_id, director_id, count(DISTINCT movie_id) AS shared_movies
FROM cast_roles
JOIN movies_directors USING (movie_id)
WHERE actor_id IS NOT NULL AND director_id IS NOT NULL
GROUP BY ALL
HAVING shared_movies >= 3
