WITH latest AS (
    SELECT store, object_name, last(size_bytes ORDER BY listed_at, size_bytes) AS size_bytes
    FROM lake_objects
    GROUP BY ALL
),
files AS (
    SELECT
        source.object_name[8:] AS rel_path,
        source.size_bytes,
        source.size_bytes IS DISTINCT FROM mirror.size_bytes AS is_due
    FROM latest source
    LEFT JOIN latest mirror
        ON mirror.store = 'mirror' AND 'silver/' || mirror.object_name = source.object_name
    WHERE source.store = 'bucket'
        AND source.object_name LIKE 'silver/%'
        AND source.object_name ILIKE '%.parquet'
)
SELECT
    if(contains(rel_path, '/'), split_part(rel_path, '/', 1), left(rel_path, -8)) AS table_name,
    count(*) AS files,
    sum(size_bytes)::BIGINT AS bytes,
    count(*) FILTER (is_due) AS files_due,
    sum(if(is_due, size_bytes, 0))::BIGINT AS bytes_due
FROM files
GROUP BY ALL
