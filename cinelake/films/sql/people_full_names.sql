SELECT 'actor' AS kind, id, concat_ws(' ', first_name, last_name) AS full_name FROM actors
UNION ALL
SELECT 'director', id, concat_ws(' ', first_name, last_name) FROM directors
