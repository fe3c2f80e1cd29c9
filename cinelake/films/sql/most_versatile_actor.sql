SELECT actor_id, first_name, last_name, count(DISTINCT genre) AS genre_count
FROM actors
JOIN cast_roles ON actor_id = id
JOIN movies_genres USING (movie_id)
GROUP BY ALL
ORDER BY genre_count DESC, actor_id, first_name NULLS LAST, last_name NULLS LAST
LIMIT 1
