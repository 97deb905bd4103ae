"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhall.scratch import spool
from tallyhall.session import get_shuffle_partitions

Join = Callable[[DataFrame], DataFrame]

ROWS_PER_SHARD = 100_000
ROWS_PER_PARTITION = 2_000_000
BROADCAST_BYTES = 32 * 2**20

_KEY_HASH = "_key_hash"
_SALT = "_shard"
_NUM_SALTS = "_shards"


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build an equi-join that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark only splits a skewed join if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. An aggregate on the join keys, before or after, silently disables the
    optimization. Adding a hash to the join keys gives the join its own partitioning. A side that
    Spark measures as small is still broadcast. In outer and anti joins the skewed side must be `left`.
    """
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(
                f"{key} must have the same type on both sides, or equal values would hash differently"
            )
    hash_col = _KEY_HASH
    while hash_col in {name.lower() for name in (*left.columns, *right.columns)}:
        hash_col += "_"
    key_hash = xxhash64(*keys)
    join_keys = [hash_col, *keys]
    if isinstance(left.schema[keys[0]].dataType, IntegralType):
        # A leading hash speeds up string sorting. Integers do not need it, so use one bit to reduce shuffle size.
        key_hash = key_hash < 0
        join_keys = [*keys, hash_col]
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), join_keys, how)
        .drop(hash_col)
    )


def lookup_join(
    wide_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that are expensive to shuffle, such as text, to a narrow, materialized lookup table.

    The lookup table is measured first and, up to `BROADCAST_BYTES`, broadcast to avoid shuffling `wide_df`.
    Falls back to `skew_join` if it is larger or the session disables broadcast joins.
    """
    if wide_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        (size_bytes,) = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
        if (size_bytes or 0) <= BROADCAST_BYTES:
            return wide_df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(wide_df, lookup_df, keys, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_shard: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join on keys with many distinct rows on both sides.

    The output can be huge even when the input is too small for Spark to detect skew, so hot keys
    are salted on the right and the matching left rows are replicated for each salt. `right` is
    read twice and should be materialized.
    """
    hot_keys = _find_hot_keys(right, keys, rows_per_shard)
    if hot_keys.isEmpty():
        return skew_join(left, right, keys)
    salted_keys = [*keys, _SALT]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    replicated_left = _replicate_across_salts(left, hot_keys, keys).repartition(
        num_partitions, *salted_keys
    )
    salted_right = _add_salt(right, hot_keys, keys).repartition(
        num_partitions, *salted_keys
    )
    return replicated_left.join(salted_right, salted_keys).drop(_SALT)


@contextmanager
def repeated_join(rows: DataFrame, key: str) -> Iterator[Join]:
    """Partition and cache a large table for repeated joins in an iterative job.

    Yields a function that joins the table to a DataFrame with one row per key. The table is partitioned
    and cached once, with hot keys salted, so each call shuffles only the other side.
    `rows` must be distinct and materialized; a lost cache block is then rebuilt from shared storage.
    """
    row_count, max_key_count = (
        rows.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    hot_keys = (
        _find_hot_keys(rows, [key], ROWS_PER_SHARD)
        if (max_key_count or 0) > ROWS_PER_SHARD
        else None
    )
    join_keys = [key] if hot_keys is None else [key, _SALT]
    salted = rows if hot_keys is None else _add_salt(rows, hot_keys, [key])
    cached = salted.repartition(
        choose_partition_count(rows, row_count or 0), *join_keys
    ).persist()

    def join(values: DataFrame) -> DataFrame:
        replicated = (
            values
            if hot_keys is None
            else _replicate_across_salts(values, hot_keys, [key])
        )
        return cached.join(replicated.hint("shuffle_hash"), join_keys).drop(_SALT)

    try:
        # Populate the cache eagerly; Spark only reuses its partitioning once it is materialized.
        cached.write.format("noop").mode("append").save()
        yield join
    finally:
        cached.unpersist()


def choose_partition_count(rows: DataFrame, row_count: int) -> int:
    """Choose enough partitions to use the cores and fit tasks in memory, without the overhead of tiny tasks.

    Returns at least 2: Spark does not treat a single partition as hash-partitioned and would reshuffle every join.
    """
    parallelism = min(
        math.ceil(row_count / ROWS_PER_SHARD),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return max(2, parallelism, math.ceil(row_count / ROWS_PER_PARTITION))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    num_salts = ceil(count("*") / rows_per_shard).alias(_NUM_SALTS)
    return spool(rows.groupBy(*keys).agg(num_salts).filter(col(_NUM_SALTS) > 1))


def _salt_count() -> Column:
    return coalesce(col(_NUM_SALTS), lit(1))


def _add_salt(rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a salt column, derived from a row hash so that it is deterministic across task retries."""
    salt = pmod(xxhash64(*rows.columns), _salt_count())
    return (
        skew_join(rows, hot_keys, keys, "left").withColumn(_SALT, salt).drop(_NUM_SALTS)
    )


def _replicate_across_salts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    all_salts = explode(sequence(lit(0), _salt_count() - 1))
    return (
        skew_join(rows, hot_keys, keys, "left")
        .withColumn(_SALT, all_salts)
        .drop(_NUM_SALTS)
    )
