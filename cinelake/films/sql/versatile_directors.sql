SELECT director_id, first_name, last_name, count(DISTINCT genre) AS genre_count
FROM directors
JOIN movies_directors ON director_id = id
JOIN movies_genres USING (movie_id)
GROUP BY ALL
HAVING genre_count >= 3
