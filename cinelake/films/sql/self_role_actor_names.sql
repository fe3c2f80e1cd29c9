SELECT DISTINCT first_name, last_name
FROM actors
WHERE id IN (SELECT actor_id FROM cast_roles WHERE role = 'Himself')
