SELECT
    'oldest' AS list_name,
    row_number() OVER (ORDER BY year, id NULLS LAST, name NULLS LAST)::INT AS place,
    id, name, year
FROM movies
WHERE year IS NOT NULL
QUALIFY place <= 5
UNION ALL
SELECT
    'newest',
    row_number() OVER (ORDER BY year DESC NULLS LAST, id NULLS LAST, name NULLS LAST)::INT AS place,
    id, name, year
FROM movies
QUALIFY place <= 5
