SELECT
    (SELECT count(*) FROM movies) AS movie_rows,
    (SELECT count(*) FROM cast_roles) AS cast_rows,
    (SELECT count(id) FROM directors) AS director_ids,
    (SELECT count(*) FILTER (gender = 'M') FROM actors) AS male_actors,
    (SELECT count(DISTINCT genre) FROM movies_genres) AS genres,
    (SELECT min(id) FROM movies) AS smallest_movie_id
