"""Range-partition a corpus into shards of nearly equal byte size, using split points from a size-weighted sample.

A document's key is a hash of its text followed by a hash of its id. This mixes all sources across shards
and keeps duplicate texts adjacent, while still allowing an oversized group of duplicates to be split.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pandas_udf,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tallyhall.llm import corpus
from tallyhall.scratch import workspace
from tallyhall.session import get_shuffle_partitions

RECORD_OVERHEAD = 8

_ID_BITS = 22
_DRAWS_AT_QUANTILES = 64
_RANGES_PER_TASK = 2
_FEW_ROWS = 64


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001, **extra_cols: Column
) -> DataFrame:
    """Return each `doc_id` with its `size`, zero-based `shard` and `slot` within the shard, and any `extra_cols`.

    The size is the text's UTF-8 byte length plus 8, so null and empty texts have size 8. A shard deviates
    from the mean shard size by at most `tolerance` times that mean or the largest document, whichever is
    greater. With few documents, some shards stay empty. `extra_cols` are expressions over `text` and
    `doc_id`, and are the only payload in the single shuffle.
    Texts are never truncated. Duplicate ids are deduplicated by keeping the maximum text. Rows with a null
    id and other input columns are ignored, and empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text_hash = shiftleft(shiftrightunsigned(xxhash64("text"), _ID_BITS + 2), _ID_BITS)
    records = corpus.texts(docs).select(
        "doc_id",
        (octet_length("text").cast("long") + RECORD_OVERHEAD).alias("size"),
        (text_hash + pmod(xxhash64("doc_id"), lit(2**_ID_BITS))).alias("_key"),
        *[value.alias(name) for name, value in extra_cols.items()],
    )
    with workspace(docs.sparkSession) as materialize:
        ranges = _KeyRanges.fine_enough(
            materialize(records.select("_key", "size")), num_shards, tolerance
        )
    shard = ranges.shard_numbers(num_shards)
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    first_slot = row_offsets - row_offsets[np.searchsorted(shard, shard)]

    assigned = records.withColumn(
        "_range", _lookup_by_range(ranges.starts, shard=shard, first_slot=first_slot)
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range.start").orderBy("_key", "doc_id")
    )
    slot = (col("_range.first_slot") + row_number - 1).alias("slot")
    return assigned.select(
        "doc_id",
        "size",
        *extra_cols,
        col("_range.shard").cast("int").alias("shard"),
        slot,
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the texts as a new Parquet table partitioned by shard. Multiple tasks write each shard."""
    assign_shards(docs, num_shards, text=col("text")).write.partitionBy(
        "shard"
    ).parquet(path)


def _lookup_by_range(starts: np.ndarray, **tables: np.ndarray) -> Column:
    """Return a struct with the `start` of the range containing a row's key and that range's value in each table."""
    entries = pd.DataFrame({"start": starts, **tables})

    @pandas_udf(", ".join(f"{name} long" for name in entries))
    def look_up(keys: pd.Series) -> pd.DataFrame:
        return entries.iloc[np.searchsorted(starts, keys, "right") - 1]

    return look_up("_key")


@dataclass(frozen=True)
class _KeyRanges:
    """Non-empty key ranges and their exact sizes. The range count scales with shards and tasks, not rows."""

    starts: np.ndarray
    last_keys: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    largest: np.ndarray

    @classmethod
    def measure(cls, keys: DataFrame, split_points: np.ndarray) -> Self:
        stats = keys.groupBy(
            _lookup_by_range(split_points)["start"].alias("start")
        ).agg(F.min("_key"), F.max("_key"), count("*"), F.sum("size"), F.max("size"))
        return cls(
            *[
                column.to_numpy()
                for column in stats.toArrow().sort_by("start").columns[1:]
            ]
        )

    @classmethod
    def fine_enough(cls, keys: DataFrame, num_shards: int, tolerance: float) -> Self:
        """Start from a single range and split oversized ranges at sampled keys until none remain."""
        num_tasks = get_shuffle_partitions(keys.sparkSession)
        ranges = cls.measure(keys, np.zeros(1, np.int64))
        attempt = 0
        while (sample_counts := ranges._draws(num_shards, tolerance, num_tasks)).any():
            attempt += 1
            ranges = cls.measure(
                keys,
                np.union1d(ranges.starts, ranges._sample(keys, sample_counts, attempt)),
            )
        return ranges

    def shard_numbers(self, num_shards: int) -> np.ndarray:
        """Assign ranges to shards by byte midpoint, so each boundary is the split point nearest to a quantile."""
        midpoints = np.cumsum(self.sizes) - self.sizes / 2
        return (midpoints * num_shards / max(self.sizes.sum(), 1)).astype(np.int64)

    def _is_one_group(self) -> np.ndarray:
        return self.starts >> _ID_BITS == self.last_keys >> _ID_BITS

    def _draws(self, num_shards: int, tolerance: float, num_tasks: int) -> np.ndarray:
        """Return each range's sample count: zero unless it is too large for a task or too coarse at a quantile."""
        shard_size = max(self.sizes.sum(), 1) / num_shards
        ends = np.cumsum(self.sizes)
        quantiles = (
            np.ceil(ends / shard_size) - np.floor((ends - self.sizes) / shard_size) - 1
        )
        load = (
            num_tasks
            * _RANGES_PER_TASK
            * np.maximum(
                self.sizes / (shard_size * num_shards),
                self.rows / max(self.rows.sum(), 1),
            )
        )
        quantile_samples = (_DRAWS_AT_QUANTILES + 4 * quantiles) * (
            (quantiles > 0) & (self.sizes > tolerance * shard_size)
        )
        load_samples = np.ceil(2 * load) * ((load > 1) & (self.rows > _FEW_ROWS))
        is_small_group = (
            self._is_one_group()
            & (self.sizes <= self.largest.max(initial=0))
            & (self.rows <= _FEW_ROWS)
        )
        is_splittable = (self.starts < self.last_keys) & ~is_small_group
        return ((quantile_samples + load_samples) * is_splittable).astype(np.int64)

    def _sample(self, keys: DataFrame, counts: np.ndarray, attempt: int) -> np.ndarray:
        """Return new split points around each sampled key's group, or around the key if its range is one group."""
        with_range = keys.withColumn(
            "range",
            _lookup_by_range(
                self.starts, draws=counts, sizes=self.sizes, rows=self.rows
            ),
        )
        # The second term prevents large numbers of tiny documents from being undersampled.
        weight = col("size") / col("range.sizes") + 1 / col("range.rows")
        uniform = pmod(xxhash64(lit(attempt), "_key"), lit(2**53)) / 2**53
        sampled = (
            with_range.where(uniform < weight * col("range.draws"))
            .select("_key")
            .toArrow()["_key"]
            .to_numpy()
        )
        one_group = self._is_one_group()[
            np.searchsorted(self.starts, sampled, "right") - 1
        ]
        groups = sampled[~one_group] >> _ID_BITS
        return np.concatenate(
            [
                sampled[one_group],
                sampled[one_group] + 1,
                groups << _ID_BITS,
                (groups + 1) << _ID_BITS,
            ]
        )
