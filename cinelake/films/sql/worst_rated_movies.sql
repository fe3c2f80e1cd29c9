SELECT
    row_number() OVER (ORDER BY rank, id NULLS LAST, name NULLS LAST)::INT AS place,
    id, name, rank
FROM movies
WHERE rank IS NOT NULL
QUALIFY place <= 5
