"""Runtime Bloom filter settings that prune unmatched rows before join shuffles in external SQL.

When one side of a shuffle join has a predicate, Spark can build a Bloom filter from its join keys
and apply it to the other side's scan. By default this requires a creation side under 10 MB and an
application side over 10 GB. The filter has no false negatives, so results stay exact.
"""

from __future__ import annotations

PREFIX = "spark.sql.optimizer.runtime.bloomFilter"

# Filters are sized at one key per this many catalog bytes, up to 16 MB per filter.
CATALOG_BYTES_PER_KEY = 128
MIN_KEYS, MAX_KEYS = 2**20, 2**25
BITS_PER_KEY = 4


def join_filter_settings(catalog_bytes: int) -> dict[str, str]:
    """Return Bloom filter settings for joins among tables totalling `catalog_bytes`."""
    num_keys = min(max(catalog_bytes // CATALOG_BYTES_PER_KEY, MIN_KEYS), MAX_KEYS)
    settings = {
        "applicationSideScanSizeThreshold": "16m",
        "creationSideThreshold": "2g",
        "expectedNumItems": num_keys,
        "maxNumItems": MAX_KEYS,
        "numBits": num_keys * BITS_PER_KEY,
        "maxNumBits": MAX_KEYS * BITS_PER_KEY,
    }
    return {f"{PREFIX}.{name}": str(value) for name, value in settings.items()}
