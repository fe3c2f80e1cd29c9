SELECT director_id, first_name, last_name, avg(rank) AS avg_rank
FROM directors
JOIN movies_directors ON director_id = directors.id
JOIN movies ON movies.id = movie_id
WHERE rank IS NOT NULL
GROUP BY ALL
ORDER BY avg_rank DESC, director_id, first_name NULLS LAST, last_name NULLS LAST
LIMIT 1
