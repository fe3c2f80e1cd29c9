WITH latest AS (
    SELECT *
    FROM lake_objects
    QUALIFY row_number() OVER (
        PARTITION BY store, object_name ORDER BY listed_at DESC, size_bytes DESC
    ) = 1
),
source AS (
    SELECT object_name[8:] AS rel_path, size_bytes AS source_bytes
    FROM latest
    WHERE store = 'bucket' AND object_name LIKE 'silver/%' AND object_name ILIKE '%.parquet'
),
mirror AS (
    SELECT object_name AS rel_path, size_bytes AS mirror_bytes FROM latest WHERE store = 'mirror'
)
SELECT
    rel_path,
    source_bytes,
    mirror_bytes,
    CASE
        WHEN source_bytes = mirror_bytes THEN 'skip'
        WHEN source_bytes <> mirror_bytes THEN 'copy_changed'
        WHEN mirror_bytes IS NULL THEN 'copy_missing'
        ELSE 'keep'
    END AS action
FROM source
FULL JOIN mirror USING (rel_path)
