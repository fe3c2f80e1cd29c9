WITH audited (table_name, column_name, target) AS (
    VALUES
        ('movies', 'id', 'movies'),
        ('actors', 'id', 'actors'),
        ('directors', 'id', 'directors'),
        ('movies_genres', 'movie_id', 'movies'),
        ('movies_directors', 'movie_id', 'movies'),
        ('movies_directors', 'director_id', 'directors'),
        ('cast_roles', 'movie_id', 'movies'),
        ('cast_roles', 'actor_id', 'actors'),
        ('directors_genres', 'director_id', 'directors')
),
sightings (table_name, column_name, id) AS (
    SELECT 'movies', 'id', id FROM movies
    UNION ALL SELECT 'actors', 'id', id FROM actors
    UNION ALL SELECT 'directors', 'id', id FROM directors
    UNION ALL SELECT 'movies_genres', 'movie_id', movie_id FROM movies_genres
    UNION ALL SELECT 'movies_directors', 'movie_id', movie_id FROM movies_directors
    UNION ALL SELECT 'movies_directors', 'director_id', director_id FROM movies_directors
    UNION ALL SELECT 'cast_roles', 'movie_id', movie_id FROM cast_roles
    UNION ALL SELECT 'cast_roles', 'actor_id', actor_id FROM cast_roles
    UNION ALL SELECT 'directors_genres', 'director_id', director_id FROM directors_genres
),
counted AS (SELECT table_name, column_name, id, count(*) AS times FROM sightings GROUP BY ALL)
SELECT
    audited.table_name,
    audited.column_name,
    coalesce(sum(seen.times), 0)::BIGINT AS row_count,
    coalesce(sum(seen.times) FILTER (seen.id IS NULL), 0)::BIGINT AS null_rows,
    count(seen.id) AS distinct_ids,
    count(seen.id) FILTER (seen.times > 1) AS repeated_ids,
    coalesce(
        sum(seen.times) FILTER (seen.id IS NOT NULL AND defined.id IS NULL), 0
    )::BIGINT AS orphan_rows
FROM audited
LEFT JOIN counted seen USING (table_name, column_name)
LEFT JOIN counted defined ON defined.table_name = target AND defined.id = seen.id
GROUP BY ALL
