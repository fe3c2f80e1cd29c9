SELECT year FROM movies GROUP BY year HAVING bool_and(rank > 7)
