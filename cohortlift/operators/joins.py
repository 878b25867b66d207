"""Skew- and size-aware joins that keep hot keys and large tables from overloading a task or executor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    rand,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from cohortlift.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16

# A key is hot if it has at least this share of the rows, and enough sampled rows to justify more than one task.
HOT_SHARE, HOT_SAMPLE_ROWS = 0.01, 100
_SAMPLE_FRACTION = 0.01
_HOT_KEYS = "hot_key_hashes"
_EVEN = "evenly_spread"
_BUCKETED = "bucketed"


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so numeric and string representations of a key hash to the same value."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def sampled_key(key: str) -> Column:
    """Return the key's hash for a random 1% sample of rows, and null for the rest."""
    return when(rand(seed=0) < _SAMPLE_FRACTION, key_hash([key]))


def mark_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Detect hot keys and store their hashes in the key column's metadata for :func:`skew_aware_join`.

    Detection needs only a sample of the key column.
    """
    hot_hashes, _ = _detect_key_skew(
        df.select(sampled_key(key).alias("sampled_key")).groupBy("sampled_key").count()
    )
    return df.withMetadata(key, {_HOT_KEYS: hot_hashes}) if hot_hashes else df


def mark_key_distribution(
    df: DataFrame, key: str, sample_counts: DataFrame
) -> DataFrame:
    """Like :func:`mark_hot_keys`, but also record whether the keys are evenly distributed across tasks.

    Use this when the keys have already been scanned and each :func:`sampled_key` is available with its ``count``.
    """
    hot_hashes, is_even = _detect_key_skew(sample_counts)
    return df.withMetadata(
        key, {_HOT_KEYS: hot_hashes} if hot_hashes else {_EVEN: is_even}
    )


def _detect_key_skew(sample_counts: DataFrame) -> tuple[list[int], bool]:
    """Return the hot key hashes, and whether the most frequent key has less than one partition's share of the rows."""
    top_key_counts = dict(
        sample_counts.orderBy(desc("count")).take(round(1 / HOT_SHARE) + 1)
    )
    sample_size = _SAMPLE_FRACTION * top_key_counts.pop(None, 0)
    num_partitions = int(
        sample_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_hashes = [
        value
        for value, count in top_key_counts.items()
        if count >= max(HOT_SHARE * sample_size, HOT_SAMPLE_ROWS)
    ]
    return hot_hashes, max(top_key_counts.values(), default=0) < max(
        sample_size / num_partitions, HOT_SAMPLE_ROWS
    )


def mark_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Record in column metadata that the data is bucketed by ``key``, so :func:`skew_aware_join` avoids shuffling it."""
    return df.withMetadata(key, {_BUCKETED: True})


def is_bucketed(df: DataFrame, key: str) -> bool:
    """Return whether the column has the metadata flag set by :func:`mark_bucketed`."""
    return any(field.name == key and _BUCKETED in field.metadata for field in df.schema)


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    Values of the first key that are marked as hot are salted: their fact rows are spread across partitions, and the
    matching lookup rows are replicated to each.

    Milder skew is left to adaptive query execution (AQE). AQE splits a partition only if both sides come directly from
    a shuffle, and a side that was just aggregated by the join keys is not shuffled again. Adding a hash of the keys to
    the join forces a shuffle of the small lookup side, and lets both sides sort on a numeric column.

    Facts marked as evenly distributed use a plain join, which avoids that extra shuffle. A lookup table marked as
    bucketed by the first key is not shuffled at all, except for its hot-key rows.
    """
    key_metadata = facts.schema[keys[0]].metadata
    hot_hashes = key_metadata.get(_HOT_KEYS)
    if not is_bucketed(lookup, keys[0]):
        return (
            facts.join(lookup, list(keys), how)
            if key_metadata.get(_EVEN)
            else _salted_join(facts, lookup, keys, how, hot_hashes)
        )
    if not hot_hashes:
        return _join_on_first_key(facts, lookup, keys, how)
    is_hot = key_hash(keys[:1]).isin(hot_hashes)
    hot_joined = _salted_join(
        facts.filter(is_hot), lookup.filter(is_hot), keys, how, hot_hashes
    )
    return hot_joined.unionByName(
        _join_on_first_key(facts.filter(~is_hot), lookup, keys, how)
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: list | None,
) -> DataFrame:
    base_hash = fact_hash = lookup_hash = key_hash(keys)
    if hot_hashes:
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = when(key_hash(keys[:1]).isin(hot_hashes), num_partitions).otherwise(
            1
        )
        # Salt by partition ID because, unlike a random number, it is stable across task retries.
        fact_hash = base_hash.bitwiseXOR(spark_partition_id() % num_salts)
        lookup_hash = explode(
            transform(
                sequence(lit(0), num_salts - 1), lambda salt: base_hash.bitwiseXOR(salt)
            )
        )
    facts = facts.withColumn("join_slot", fact_hash)
    lookup = lookup.withColumn("join_slot", lookup_hash)
    return facts.join(lookup, ["join_slot", *keys], how).drop("join_slot")


def _join_on_first_key(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on the first key and match the rest with non-equi conditions.

    Spark uses bucketing only if the bucket columns cover every equi-join key.
    """
    key_aliases = {key: f"table_{key}" for key in keys}
    residual_conditions = [
        array_contains(array(key), col(key_aliases[key])) for key in keys[1:]
    ]
    equi_condition = col(keys[0]) == col(key_aliases[keys[0]])
    return facts.join(
        lookup.withColumnsRenamed(key_aliases),
        [equi_condition, *residual_conditions],
        how,
    ).drop(*key_aliases.values())


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a DataFrame and hint a broadcast join if it fits in ``limit_bytes``, or a sort-merge join otherwise.

    Use this for small results derived from large tables, such as the arms in use. Spark estimates them to be as large
    as their source, and would shuffle the other side of the join before learning their actual size.
    """
    df = materialize(df)
    return broadcast(df) if _size_in_bytes(df) <= limit_bytes else df.hint("merge")


def broadcast_or_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Broadcast-join ``lookup`` if it fits in ``limit_bytes``; otherwise detect hot keys and use :func:`skew_aware_join`."""
    lookup = materialize(lookup)
    if _size_in_bytes(lookup) <= limit_bytes:
        return facts.join(broadcast(lookup), list(keys), how)
    return skew_aware_join(
        mark_hot_keys(facts, keys[0]), lookup.hint("merge"), keys, how
    )


def prune_if_broadcastable(
    df: DataFrame, filter_keys: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Semi-join to ``filter_keys`` if they are small enough to broadcast; otherwise return ``df`` unchanged.

    Use this to reduce shuffle volume ahead of a join that would drop the same rows anyway.
    """
    filter_keys = materialize(filter_keys.distinct())
    if _size_in_bytes(filter_keys) > limit_bytes:
        return df
    return df.join(broadcast(filter_keys), filter_keys.columns, "left_semi")


def _size_in_bytes(df: DataFrame) -> int:
    row_string = concat_ws("", *(col(name).cast("string") for name in df.columns))
    row_bytes = octet_length(row_string) + _BYTES_PER_FIELD * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0
