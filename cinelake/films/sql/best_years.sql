SELECT
    row_number() OVER (ORDER BY avg(rank) DESC NULLS LAST, year NULLS LAST)::INT AS place,
    year,
    avg(rank) AS avg_rank
FROM movies
GROUP BY year
QUALIFY place <= 10
