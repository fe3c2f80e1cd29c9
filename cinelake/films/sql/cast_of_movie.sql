SELECT actor_id, first_name, last_name, role
FROM cast_roles
JOIN actors ON actors.id = actor_id
WHERE movie_id = 100
