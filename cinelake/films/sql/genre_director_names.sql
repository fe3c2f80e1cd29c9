SELECT DISTINCT first_name, last_name
FROM directors
JOIN movies_directors ON director_id = id
JOIN movies_genres USING (movie_id)
WHERE genre = 'Action'
