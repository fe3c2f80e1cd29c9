SELECT
    row_number() OVER (ORDER BY year DESC, movie_id, name NULLS LAST)::INT AS place,
    movie_id, name, year
FROM movies
JOIN movies_genres ON movie_id = id
WHERE year > 1990 AND genre = 'Action'
QUALIFY place <= 15
