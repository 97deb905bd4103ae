"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    sort_array,
    struct,
)

from tallyhall.llm import corpus, tokens
from tallyhall.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
)
from tallyhall.llm.bin_patterns import Pattern, plan_patterns
from tallyhall.llm.tasks import Columns, map_texts
from tallyhall.operators.ordered import split_into_blocks, running_count
from tallyhall.scratch import spool

CAPACITY = 1024


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it into pieces if it exceeds the capacity.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). Only a document's first piece can be shorter than the capacity.
    A null or empty text produces one piece containing only the EOS token.

    Texts are never truncated. Rows are deduplicated by id, keeping the maximum text. Rows with a null
    id and extra columns are ignored, and empty input returns an empty result.
    """

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        token_ids, offsets = tokens.get_encoder(tokenizer).encode(chunk["text"], eos_id)
        full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
        doc_index = parent_row_indices(full_pieces + 1)
        piece_index = concat_ranges(0, full_pieces + 1)
        lengths = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
        bounds = sizes_to_offsets(lengths)
        return (
            chunk["doc_id"].take(doc_index),
            piece_index,
            bounds[:-1] - offsets[doc_index],
            lengths,
            to_binary_array(token_ids, bounds),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(corpus.texts(docs), tokenize_chunk, schema, tokens.CHUNK_BYTES)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both zero-based and without gaps.

    Pieces are keyed by `doc_id` and `piece` and must have a `length`. Other columns are preserved, but
    an existing `sequence_id` or `offset` is replaced. One packing plan is built for the whole corpus
    from the length histogram. Pieces of equal length are then numbered in id order to break ties, and
    that number determines each piece's slot in the plan.
    """
    pieces = spool(pieces.drop("sequence_id", "offset"))
    patterns = plan_patterns(dict(pieces.groupBy("length").count().collect()), capacity)
    numbered = (
        split_into_blocks(pieces, ["length"], "doc_id", "piece")
        .scan(_number=running_count())
        .rows
    )
    piece_number = col("_number") - 1
    slot = element_at(
        F.filter(
            "_places", lambda candidate: candidate["first_number"] <= piece_number
        ),
        -1,
    )
    # The plan has at most one row per length, so it is small enough to broadcast.
    assigned = numbered.join(
        broadcast(_places(pieces.sparkSession, patterns)), "length"
    ).withColumn("_place", slot)
    sequence_id = (
        col("_place.first_sequence") + piece_number - col("_place.first_number")
    )
    return assigned.select(
        *corpus.get_quoted_columns(pieces),
        sequence_id.alias("sequence_id"),
        "_place.offset"
    )


def _places(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a per-length lookup table mapping ranges of piece numbers to consecutive sequences and an offset."""
    slots = defaultdict(list)
    piece_counts = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        for length, offset in zip(lengths, sizes_to_offsets(lengths).tolist()):
            slots[length].append((piece_counts[length], sequence_id, offset))
            piece_counts[length] += repeats
        sequence_id += repeats
    slot_type = pa.struct(
        {name: pa.int64() for name in ("first_number", "first_sequence", "offset")}
    )
    columns = {
        "length": pa.array(slots.keys(), pa.int64()),
        "_places": pa.array(slots.values(), pa.list_(slot_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id` and `ids`, with `doc_ids` and `lengths` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
