WITH appearances AS (SELECT actor_id, genre FROM cast_roles JOIN movies_genres USING (movie_id))
SELECT 'Horror' AS genre, id AS actor_id, first_name, last_name
FROM actors
WHERE id NOT IN (SELECT actor_id FROM appearances WHERE genre = 'Horror')
UNION ALL
SELECT 'Comedy', id, first_name, last_name
FROM actors
WHERE id NOT IN (SELECT actor_id FROM appearances WHERE genre = 'Comedy')
