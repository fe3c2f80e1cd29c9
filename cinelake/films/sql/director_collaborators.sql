SELECT DISTINCT actors.first_name, actors.last_name
FROM directors
JOIN movies_directors ON director_id = directors.id
JOIN cast_roles USING (movie_id)
JOIN actors ON actors.id = actor_id
WHERE directors.first_name = 'Ilvane' AND directors.last_name = 'Quorrelmy'
