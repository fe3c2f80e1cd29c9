SELECT
    id AS movie_id, name, year, rank,
    (floor(year / 10) * 10)::INT AS decade,
    coalesce(
        (
            SELECT list(DISTINCT genre ORDER BY genre)
            FROM movies_genres tag
            WHERE tag.movie_id = id AND genre IS NOT NULL
        ),
        []
    ) AS genres,
    (SELECT count(DISTINCT actor_id) FROM cast_roles link WHERE link.movie_id = id) AS actor_count,
    (
        SELECT count(DISTINCT director_id) FROM movies_directors link WHERE link.movie_id = id
    ) AS director_count
FROM movies
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY rank DESC NULLS LAST, year DESC NULLS LAST, name NULLS LAST
) = 1
