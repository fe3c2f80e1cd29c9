SELECT director_id, first_name, last_name, count(movie_id) AS movie_count
FROM directors
JOIN movies_directors ON director_id = id
GROUP BY ALL
HAVING movie_count >= 5
