SELECT id, name FROM movies ANTI JOIN movies_genres ON movie_id = id
