WITH uses AS (SELECT name, count(*) AS times FROM movies GROUP BY name)
SELECT count(*) AS titles, coalesce(sum(times), 0)::BIGINT AS movie_rows
FROM uses
WHERE times > 1
