"""Deterministic train/holdout splits.

Each function returns a predicate that is true for holdout rows. It depends only on the row keys,
so unlike ``randomSplit`` it is stable across row ordering, partitioning and retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.numbers import uniform

HOLDOUT_FRACTION = Fraction(1, 5)
TEST_SEED = 1
VALIDATION_SEED = 2

# Keys whose first MD5 byte is below this threshold go to the training set: 205 of 256, about 80%.
_TRAIN_BYTE_THRESHOLD = 205

# Number of additional hash bits examined in each pass of the search for the cutoff row.
_BITS_PER_PASS = 12


def hash_holdout(key: Sequence[str]) -> Column:
    """Hold out about 20% of rows based on the MD5 digest of the colon-separated key columns.

    Split assignments stay stable as the table grows and can be reproduced in other systems.
    """
    first_byte = F.substring(F.md5(F.concat_ws(":", *key)), 1, 2)
    return first_byte >= f"{_TRAIN_BYTE_THRESHOLD:02x}"


def random_holdout(
    key: Sequence[str], seed: int, fraction: Fraction = HOLDOUT_FRACTION
) -> Column:
    """Hold out each key with probability ``fraction``; rows with the same key share a split."""
    return uniform(seed, *key) < float(fraction)


def exact_holdout(
    rows: DataFrame,
    key: Sequence[str],
    seed: int,
    fraction: Fraction = HOLDOUT_FRACTION,
) -> Column:
    """Randomly hold out exactly ``fraction`` of the rows, rounded up. ``key`` must be unique.

    The rows with the lowest seeded hashes are held out. Radix selection finds the cutoff row
    without a global sort: each pass buckets the hashes by their leading bits and keeps only the
    bucket containing the target rank, until that bucket is small enough to sort.
    """
    row_hash = F.xxhash64(F.lit(seed), *key)
    candidates = rows.select(row_hash.alias("draw"), *key)
    rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        leading_bits = F.shiftright("draw", shift)
        bucket_counts = sorted(candidates.groupBy(leading_bits).count().collect())
        if rank is None:
            rank = math.ceil(fraction * sum(size for _, size in bucket_counts))
        if rank == 0:
            return F.lit(False)
        for bucket, size in bucket_counts:
            if rank <= size:
                break
            rank -= size
        candidates = candidates.where(leading_bits == bucket)
        if size <= 1 << _BITS_PER_PASS:
            cutoff_row = candidates.orderBy("draw", *key).take(rank)[-1]
            return F.struct(row_hash, *key) <= F.struct(*map(F.lit, cutoff_row)).cast(
                candidates.schema
            )
    raise ValueError(f"the key {', '.join(key)} is not unique")
