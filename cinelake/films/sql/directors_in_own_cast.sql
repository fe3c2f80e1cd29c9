SELECT DISTINCT first_name, last_name
FROM (
    SELECT movie_id, first_name, last_name FROM directors JOIN movies_directors ON director_id = id
    INTERSECT
    SELECT movie_id, first_name, last_name FROM actors JOIN cast_roles ON actor_id = id
)
WHERE movie_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
