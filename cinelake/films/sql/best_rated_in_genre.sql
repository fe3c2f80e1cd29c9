SELECT
    row_number() OVER (ORDER BY rank DESC, movie_id, name NULLS LAST)::INT AS place,
    movie_id, name, rank
FROM movies
JOIN movies_genres ON movie_id = id
WHERE genre = 'Action' AND rank IS NOT NULL
GROUP BY movie_id, name, rank
QUALIFY place <= 10
