SELECT director_id, movie_id, name
FROM directors
JOIN movies_directors ON director_id = directors.id
JOIN movies ON movies.id = movie_id
WHERE first_name = 'Ilvane' AND last_name = 'Quorrelmy'
