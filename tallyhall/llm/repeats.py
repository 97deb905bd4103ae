"""Exact substring deduplication: remove long byte strings seen earlier in the corpus (after Lee et al., 2022).

No single task can index the whole corpus, so identical *windows* (substrings of the minimum length) are
first co-located. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, and an
anchor's *home* bucket is one of the locations where it occurs. A window whose anchor occurs once is unique.
The rest are shuffled to their anchor's bucket, with adjacent windows merged into one excerpt, and a
run-length index of the excerpts flags the repeats. Hashes only route; every match is verified on the bytes.

A skewed bucket is salted into parts. Repeats found within a part are final. The few windows left unmatched
go through another pass with longer anchors, which distinguish the contexts in which a passage appears.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhall.llm import corpus
from tallyhall.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    run_start_mask,
    sliding_uint64_view,
    to_list_array,
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    mix_hash64,
    slice_by_size,
    find_true_runs,
)
from tallyhall.llm.run_length_index import RunLengthIndex
from tallyhall.llm.tasks import Columns, map_partitions, map_texts, rebatch_by_group
from tallyhall.operators.joins import lookup_join, skew_join
from tallyhall.scratch import Spool, spool, workspace
from tallyhall.session import get_shuffle_partitions

MIN_BYTES = 100
PART_BYTES = 2**18

_MAX_WINDOW_BYTES = 200
_SEGMENT_WINDOWS = 2**15
_EXCERPT_WINDOWS = 2**10
_BUCKET_BITS = 9
_INDEX_BYTES = 2**19
_HASHED_BYTES = 2**16
_CHUNK_BYTES = 2**21


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return each `doc_id` with its `n_bytes`, `removed` spans (`start`, exclusive `end`) and `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` that also starts earlier, either in a document
    with a smaller id or in the same one, overlaps included. Spans may split a character, so `kept` is binary.
    Nothing is removed from null or empty texts, or from texts shorter than `min_bytes`.
    Texts are never truncated. Duplicate ids are deduplicated by keeping the maximum text. Rows with a null
    id and extra columns are ignored, and empty input produces an empty result.
    """
    if not 8 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {_MAX_WINDOW_BYTES}")
    texts = corpus.texts(docs).withColumn("text", col("text").cast("binary"))
    with workspace(docs.sparkSession) as materialize:
        spans = spool(
            _merge_spans(
                _find_repeated_spans(
                    texts, min_bytes, min(part_bytes, PART_BYTES), materialize
                )
            )
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        lookup_join(texts, spans, ["doc_id"], "left"),
        _remove_spans,
        schema,
        _CHUNK_BYTES,
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, part_bytes: int, materialize: Spool
) -> DataFrame:
    """Return possibly overlapping spans (`doc_id`, `start`, `end`) that together cover the repeated windows."""
    last_window = octet_length("text") - width
    segments = (
        texts.filter(last_window >= 0)
        .withColumn(
            "start", explode(sequence(lit(0), last_window, lit(_SEGMENT_WINDOWS)))
        )
        .withColumn(
            "text", substring("text", col("start") + 1, _SEGMENT_WINDOWS + width - 1)
        )
    )
    span_dfs = []
    anchor_bytes = max(8, width // 3 - 1)
    while True:
        assignments = materialize(
            _assign_excerpt_buckets(_compute_anchors(segments, width, anchor_bytes))
        )
        marked = materialize(
            _mark_repeated_windows(
                _extract_excerpts(segments, assignments, width, part_bytes), width
            )
        )
        span_dfs.append(
            marked.filter(col("is_repeat")).select("doc_id", "start", "end")
        )
        segments = marked.filter(~col("is_repeat")).select("doc_id", "start", "text")
        if segments.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        # Anchors eventually span the whole window. A part then retains at most one bucket's worth of
        # windows, which is under half of a full-sized part, so every skewed bucket is eventually resolved.
        anchor_bytes = width - (width - anchor_bytes) // 4
        part_bytes = min(2 * part_bytes, PART_BYTES)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of windows that share an anchor.

    Both the hashes and the sliding minima double their coverage at each step. A run in which the anchor
    occurs again, as in periodic text, is split in two so that the anchor is counted as a duplicate.
    """
    hashes = sliding_uint64_view(data).copy()
    covered = 8
    while covered < anchor_bytes:
        step = min(covered, anchor_bytes - covered)
        hashes = mix_hash64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    anchors = hashes = mix_hash64(hashes)
    while covered < width:
        step = min(covered - anchor_bytes + 1, width - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    is_run_start = run_start_mask(anchors)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    recurrences = np.flatnonzero(
        (hashes[width - anchor_bytes :] == anchors) & ~is_run_start
    )
    run_starts = np.sort(
        np.append(
            run_starts,
            recurrences[run_start_mask(np.searchsorted(run_starts, recurrences))],
        )
    )
    return run_starts, anchors[run_starts].view(np.int64)


def _compute_anchors(segments: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return one row per `anchor` run, with its `first` window in the segment and its number of `windows`."""

    def compute_runs(chunk: pa.RecordBatch) -> list[np.ndarray]:
        data, offsets = get_binary_buffers(chunk["text"])
        run_starts, anchors = _find_anchor_runs(data, offsets, width, anchor_bytes)
        segment = np.searchsorted(offsets, run_starts, "right") - 1
        windows = (
            np.minimum(
                np.append(run_starts[1:], len(data)), offsets[segment + 1] - width + 1
            )
            - run_starts
        )
        doc_ids = chunk["doc_id"].to_numpy()[segment]
        starts = chunk["start"].to_numpy()[segment]
        return [
            column[windows > 0]
            for column in (
                anchors,
                doc_ids,
                starts,
                run_starts - offsets[segment],
                windows,
            )
        ]

    def process_in_cache_sized_slices(chunk: pa.RecordBatch) -> Columns:
        slices = slice_by_size(
            pc.binary_length(chunk["text"]).to_numpy(), _HASHED_BYTES
        )
        return map(np.concatenate, zip(*[compute_runs(chunk[rows]) for rows in slices]))

    schema = "anchor long, doc_id long, start int, first int, windows int"
    return map_texts(segments, process_in_cache_sized_slices, schema, _CHUNK_BYTES)


def _assign_excerpt_buckets(anchors: DataFrame) -> DataFrame:
    """Group each segment's anchor runs into excerpts (`first`, `windows`) whose anchors share a `home` bucket."""
    # Adjacent anchors of a passage must map to the same bucket, regardless of which occurrence is chosen.
    block = shiftright(col("start") + col("first"), _BUCKET_BITS)
    bucket_id = shiftleft(xxhash64("doc_id"), 31 - _BUCKET_BITS) + block
    buckets = anchors.groupBy("anchor").agg(
        F.min(bucket_id).alias("home"), count("*").alias("runs")
    )
    bucketed = skew_join(
        anchors, buckets.filter(col("runs") > 1).drop("runs"), ["anchor"]
    )

    by_segment = Window.partitionBy("doc_id", "start").orderBy("first")
    is_contiguous = lag(col("first") + col("windows")).over(by_segment) == col("first")
    is_new = when(
        is_contiguous & (lag("home").over(by_segment) == col("home")), 0
    ).otherwise(1)
    return (
        bucketed.withColumn("is_new", is_new)
        .withColumn(
            "excerpt",
            F.sum("is_new").over(by_segment) + floor(col("first") / _EXCERPT_WINDOWS),
        )
        .groupBy("doc_id", "start", "excerpt", "home")
        .agg(
            F.min("first").alias("first"), F.sum("windows").cast("int").alias("windows")
        )
        .drop("excerpt")
    )


def _extract_excerpts(
    segments: DataFrame, assignments: DataFrame, width: int, part_bytes: int
) -> DataFrame:
    """Return each excerpt's `doc_id`, `start`, `text` and salted `part` key. `is_whole` flags unsplit buckets."""
    size = col("windows") + width - 1
    parts = assignments.groupBy("home").agg(
        ceil(F.sum(size) / part_bytes).alias("parts")
    )
    salted_key = xxhash64("home", pmod(xxhash64("doc_id", "start", "first"), "parts"))
    span = struct(
        "first",
        size.alias("size"),
        salted_key.alias("part"),
        (col("parts") == 1).alias("is_whole"),
    )
    spans = (
        skew_join(assignments, parts, ["home"])
        .groupBy("doc_id", "start")
        .agg(collect_list(span).alias("cuts"))
    )
    # The spans grow with the corpus, so they are never broadcast. The join key is unique on both sides: no skew.
    return (
        segments.join(spans, ["doc_id", "start"])
        .select("doc_id", "start", "text", inline("cuts"))
        .withColumn("text", substring("text", col("first") + 1, col("size")))
        .select(
            "part",
            "is_whole",
            "doc_id",
            (col("start") + col("first")).alias("start"),
            "text",
        )
    )


def _mark_repeated_windows(excerpts: DataFrame, width: int) -> DataFrame:
    """Return spans of repeated windows, plus unmatched spans from salted buckets with their `text` for another pass."""

    def find_spans(shard: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = get_binary_buffers(shard["text"])
        index = RunLengthIndex(data, offsets)
        is_whole = shard["is_whole"].to_numpy(zero_copy_only=False)
        for is_repeat, flags in zip((True, False), index.classify_windows(width)):
            run_starts, ends = find_true_runs(flags)
            row = np.searchsorted(index.starts, run_starts, "right") - 1
            emit = is_repeat | ~is_whole[row]
            row, run_starts, sizes = (
                row[emit],
                (run_starts - index.starts[row])[emit],
                (ends - run_starts + width - 1)[emit],
            )
            text_sizes = np.zeros_like(sizes) if is_repeat else sizes
            text = to_binary_array(
                data[concat_ranges(offsets[row] + run_starts, text_sizes)],
                sizes_to_offsets(text_sizes),
            )
            starts = shard["start"].to_numpy()[row] + run_starts
            yield shard["doc_id"].take(row), starts, starts + sizes, np.full(
                len(row), is_repeat
            ), text

    def index_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "part"):
            bounds = np.append(
                np.flatnonzero(run_start_mask(batch["part"].to_numpy())), len(batch)
            )
            for parts in slice_by_size(
                np.diff(get_binary_buffers(batch["text"])[1][bounds]), _INDEX_BYTES
            ):
                shard = batch[bounds[parts.start] : bounds[parts.stop]]
                yield from find_spans(
                    shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
                )

    partitioned = excerpts.repartition(
        get_shuffle_partitions(excerpts.sparkSession), "part"
    ).sortWithinPartitions("part")
    return map_partitions(
        partitioned,
        index_parts,
        "doc_id long, start int, end int, is_repeat boolean, text binary",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per document."""
    by_doc = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(by_doc))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    data, offsets = get_binary_buffers(chunk["text"])
    spans = chunk["spans"].flatten()
    counts = pc.list_value_length(chunk["spans"]).fill_null(0).to_numpy()
    starts, ends = (
        offsets[parent_row_indices(counts)] + bound.to_numpy()
        for bound in spans.flatten()
    )
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    kept_bytes = to_binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(counts)],
    )
    return (
        chunk["doc_id"],
        np.diff(offsets),
        to_list_array(spans, sizes_to_offsets(counts)),
        kept_bytes,
    )
