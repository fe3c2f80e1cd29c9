SELECT
    row_number() OVER (ORDER BY rank DESC NULLS LAST, id NULLS LAST, name NULLS LAST)::INT AS place,
    id, name, rank
FROM movies
QUALIFY place <= 3
