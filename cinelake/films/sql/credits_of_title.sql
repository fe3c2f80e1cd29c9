WITH titled AS (SELECT id AS movie_id FROM movies WHERE name = 'Lantern of Vorlmere')
SELECT 'actor' AS kind, movie_id, first_name, last_name
FROM titled
JOIN cast_roles USING (movie_id)
JOIN actors ON actors.id = actor_id
UNION ALL
SELECT 'director', movie_id, first_name, last_name
FROM titled
JOIN movies_directors USING (movie_id)
JOIN directors ON directors.id = director_id
