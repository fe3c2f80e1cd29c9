SELECT
    genre,
    count(*) AS link_rows,
    count(movie_id) AS total_movies,
    row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST)::INT AS place
FROM movies_genres
GROUP BY genre
