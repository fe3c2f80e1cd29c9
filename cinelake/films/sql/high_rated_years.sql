SELECT year, avg(rank) AS avg_rank, row_number() OVER (ORDER BY avg(rank) DESC, year)::INT AS place
FROM movies
WHERE year IS NOT NULL
GROUP BY year
HAVING avg_rank > 7
