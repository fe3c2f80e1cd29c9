SELECT
    count(rank) AS rated,
    count(*) - count(rank) AS unrated,
    100 * count(rank) / nullif(count(*), 0) AS percent_rated
FROM movies
