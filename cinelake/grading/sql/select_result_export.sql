SELECT
    r.movie_id,
    concat_ws(' ', a.first_name, a.last_name) AS actor,
    r.role,
    concat_ws(' ', d.first_name, d.last_name) AS director
FROM cast_roles r
JOIN actors a ON a.id = r.actor_id
JOIN movies_directors k ON k.movie_id = r.movie_id
JOIN directors d ON d.id = k.director_id
