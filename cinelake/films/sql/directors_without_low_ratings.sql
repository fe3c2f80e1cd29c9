WITH flops AS (
    SELECT director_id FROM movies_directors JOIN movies ON id = movie_id WHERE rank < 6
)
SELECT id AS director_id, first_name, last_name
FROM directors
ANTI JOIN flops ON flops.director_id = id
