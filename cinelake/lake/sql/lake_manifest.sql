WITH files AS (
    SELECT object_name[8:] AS rel_path, size_bytes
    FROM lake_objects
    WHERE store = 'bucket' AND object_name LIKE 'silver/%' AND object_name ILIKE '%.parquet'
    QUALIFY row_number() OVER (
        PARTITION BY object_name ORDER BY listed_at DESC, size_bytes DESC
    ) = 1
)
SELECT
    rel_path,
    if(contains(rel_path, '/'), split_part(rel_path, '/', 1), left(rel_path, -8)) AS table_name,
    size_bytes,
    count(*) OVER (PARTITION BY split_part(rel_path, '/', -1)) > 1 AS name_clash
FROM files
