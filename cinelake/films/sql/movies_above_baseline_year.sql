WITH baseline AS (SELECT avg(rank) AS mean FROM movies WHERE year = 1995)
SELECT id, name, rank
FROM movies
WHERE year = 2000 AND rank::DOUBLE > (SELECT mean FROM baseline)
