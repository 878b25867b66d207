"""Bounded sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def bottom_k_sample(df: DataFrame, hash_col: Column, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest ``hash_col``, which must be a 64-bit hash. Scans ``df`` twice.

    A plain sort and limit would send ``k`` rows from *every* partition to a single task. Because hashes are uniformly
    distributed, the input is first filtered with a threshold that keeps about ``2 * k`` rows.
    """
    fraction = min((2 * k + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(hash_col <= lit((fraction - 0.5) * 2.0**64))
        .orderBy(hash_col)
        .limit(k)
    )
