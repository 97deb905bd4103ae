"""Mergeable fixed-size sketches for approximate distinct counts and quantiles."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

# 2^14 registers give a standard error of 0.8%. Small sets are stored sparsely and are nearly exact.
_LOG2_REGISTERS = 14

# This KLL size keeps the normalized rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8192

_NUM_MERGE_GROUPS = 256


def sketch_merge_key() -> Column:
    """Return a grouping key for merging per-partition sketches in two stages, so no single task merges them all."""
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate doubles into a KLL sketch."""
    return kll_sketch_agg_double(value, _KLL_SIZE)


def merged_quantiles(sketch: Column | str, probabilities: Iterable[float]) -> Column:
    """Merge KLL sketches and return an array of quantiles. Each is an input value, never interpolated."""
    return kll_sketch_get_quantile_double(
        kll_merge_agg_double(sketch, _KLL_SIZE), lit(list(probabilities))
    )


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch. Nulls are skipped."""
    return hll_sketch_agg(value, _LOG2_REGISTERS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch, independent of insertion order.

    An unmerged sketch uses an order-dependent estimator. Merging the sketch with itself switches
    to the estimator that only reads the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
