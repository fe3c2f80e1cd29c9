SELECT 'actor_first' AS search_name, id, first_name, last_name
FROM actors WHERE first_name = 'John'
UNION ALL
SELECT 'actor_last', id, first_name, last_name
FROM actors WHERE last_name = 'Oskelby'
UNION ALL
SELECT 'actor_first_and_gender', id, first_name, last_name
FROM actors WHERE first_name = 'Julia' AND gender = 'F'
UNION ALL
SELECT 'director_first', id, first_name, last_name
FROM directors WHERE first_name = 'Steven'
