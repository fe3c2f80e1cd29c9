SELECT 'year' AS search_name, id, name FROM movies WHERE year = 1995
UNION ALL
SELECT 'year_range', id, name FROM movies WHERE year >= 2000 AND year <= 2005
UNION ALL
SELECT 'rating', id, name FROM movies WHERE rank = 5
UNION ALL
SELECT 'year_and_rating', id, name FROM movies WHERE year = 2000 AND rank > 8
UNION ALL
SELECT 'prefix', id, name FROM movies WHERE starts_with(name, 'Zarvoth Saga')
