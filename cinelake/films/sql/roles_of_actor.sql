SELECT actor_id, movie_id, role
FROM actors
JOIN cast_roles ON actor_id = actors.id
WHERE first_name = 'Tavrin' AND last_name = 'Oskelby'
