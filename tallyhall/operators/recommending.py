"""Item recommendations from implicit feedback using matrix factorization (Hu, Koren and Volinsky, 2008)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit

from tallyhall.operators.joins import choose_partition_count, skew_join
from tallyhall.operators.leaders import top_k
from tallyhall.operators.ordered import add_row_numbers
from tallyhall.scratch import spool, workspace

ITEMS_PER_BLOCK = 100_000

_MAX_SCORES_PER_BATCH = 2**21
_SCORES_SCHEMA = "user long, item long, score double"


def recommend_items(
    interactions: DataFrame,
    count: int,
    rank: int = 48,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return up to `count` top-scoring unseen `item_id`s for each `user_id`, with `place` and `score`.

    The model is trained on all distinct user-item pairs, and the top-k is exact for that model. Item
    factors are broadcast one bounded block at a time, and each task emits only the top rows per user.
    """
    with workspace(interactions.sparkSession) as persist:
        interactions = persist(interactions.select("user_id", "item_id").distinct())
        user_index, item_index = (
            persist(
                add_row_numbers(
                    interactions.select(f"{entity}_id").distinct(),
                    [],
                    [f"{entity}_id"],
                    entity,
                )
            )
            for entity in ("user", "item")
        )
        pairs = persist(
            skew_join(
                skew_join(interactions, user_index, ["user_id"]),
                item_index,
                ["item_id"],
            ).select("user", "item")
        )
        pair_count, max_item_index = pairs.agg(F.count("*"), F.max("item")).first()

        top_items = pairs.limit(0).withColumns({"score": lit(0.0), "place": lit(0)})
        if pair_count:
            als = ALS(
                rank=rank,
                maxIter=8,
                regParam=2.0,
                implicitPrefs=True,
                alpha=8.0,
                seed=0,
            )
            model = als.setNumBlocks(choose_partition_count(pairs, pair_count)).fit(
                pairs.withColumn("rating", lit(1.0))
            )
            for block in range(math.ceil(max_item_index / items_per_block)):
                in_block = col("item").between(
                    block * items_per_block + 1, (block + 1) * items_per_block
                )
                item_factors = model.itemFactors.withColumnRenamed("id", "item").filter(
                    in_block
                )
                seen_items = (
                    pairs.filter(in_block)
                    .groupBy("user")
                    .agg(collect_list("item").alias("used"))
                )
                user_factors = model.userFactors.withColumnRenamed("id", "user").join(
                    seen_items, "user", "left"
                )
                candidates = _top_items_in_block(
                    user_factors, item_factors, count
                ).unionByName(top_items.drop("place"))
                top_items = persist(
                    top_k(candidates, ["user"], [desc("score"), "item"], count)
                )
        recommendations = skew_join(
            skew_join(top_items, user_index, ["user"]), item_index, ["item"]
        )
        return spool(recommendations.select("user_id", "place", "item_id", "score"))


def _top_items_in_block(
    user_factors: DataFrame, item_factors: DataFrame, count: int
) -> DataFrame:
    """Return each user's top-scoring unseen items within a block of consecutive item indices."""
    block = item_factors.toArrow().sort_by("item")
    item_offset = block["item"][0].as_py()
    block_size = len(block)
    item_matrix = (
        block["features"].combine_chunks().flatten().to_numpy().reshape(block_size, -1)
    )
    broadcast_matrix = user_factors.sparkSession.sparkContext.broadcast(item_matrix)
    k = min(count, block_size)
    chunk_size = _MAX_SCORES_PER_BATCH // block_size + 1

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            scores = (
                chunk["features"].flatten().to_numpy().reshape(len(chunk), -1)
                @ broadcast_matrix.value.T
            )
            row_indices = np.arange(len(chunk))
            seen_row_indices = row_indices.repeat(
                chunk["used"].value_lengths().fill_null(0)
            )
            scores[
                seen_row_indices, chunk["used"].flatten().to_numpy() - item_offset
            ] = -np.inf
            row_indices = row_indices.repeat(k)
            item_indices = scores.argpartition(-k)[:, -k:].ravel()
            columns = {
                "user": chunk["user"].take(row_indices).cast(pa.int64()),
                "item": item_indices + item_offset,
                "score": scores[row_indices, item_indices].astype(np.float64),
            }
            yield pa.record_batch(columns).filter(np.isfinite(columns["score"]))

    return user_factors.mapInArrow(score_batches, _SCORES_SCHEMA)
