"""Deterministic hash-based sampling by key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName, as_column

SAMPLE_FRACTION = 0.2
SEED = 42
SAMPLE_BUCKETS = 10_000


def in_sample(
    key: ColumnOrName, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Check whether a key belongs to the sample.

    Membership depends only on a hash of the seed and key. Unlike ``DataFrame.sample``, it is
    independent of partitioning and retries, and all rows with the same key get the same result
    without a shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sample fraction must lie between 0 and 1, not {fraction}."
        )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % SAMPLE_BUCKETS
    return bucket < round(fraction * SAMPLE_BUCKETS)
