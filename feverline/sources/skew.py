"""Mitigate join skew by salting only the hot keys.

Adaptive query execution measures skew in compressed bytes, so it misses hot keys whose rows are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys

SALT_COLUMN = "_salt"

# Minimum row count for a key to be considered hot, and the number of salt buckets it is split into.
HOT_KEY_ROW_THRESHOLD = 50_000
NUM_SALT_BUCKETS = 1_024

# Maximum number of keys to salt. Less frequent keys each hold under 0.1% of the rows and are joined unsalted.
_MAX_HOT_KEYS = 1_000


def salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides as an extra join key. Finding hot keys scans the keys of ``skewed_df`` once.

    ``skewed_df`` must be read directly from Parquet. A hot key's rows are salted by file name and row index, which
    are stable across task retries, and its rows in ``other_df`` are replicated for every salt value.
    """
    key_hash = F.xxhash64(*keys)
    top_keys = skewed_df.agg(
        F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    ).first()[0]
    is_hot = key_hash.isin(
        [hash_value for hash_value, count in top_keys if count >= HOT_KEY_ROW_THRESHOLD]
    )
    position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    return (
        skewed_df.withColumn(
            SALT_COLUMN,
            F.when(is_hot, F.pmod(position_hash, NUM_SALT_BUCKETS)).otherwise(0),
        ),
        other_df.withColumn(
            SALT_COLUMN,
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
            ),
        ),
    )
