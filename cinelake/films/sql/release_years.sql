SELECT row_number() OVER (ORDER BY year DESC NULLS LAST)::INT AS place, year
FROM movies
GROUP BY year
ORDER BY place
