"""Line-level deduplication: remove blocks of lines that a document shares with an earlier document.

Candidate pairs come from the hashes of rare shared lines: a document is aligned with the first document
containing each such line. Long documents are aligned in sections so that every pair fits in a task.

Alignment alone can miss blocks, because each line of a block may first occur in a different document
and an alignment matches a line only once. Every minimal run of lines that qualifies as a block is
therefore also matched with its own first occurrence. No block is missed, and the number of matches
stays linear in the number of lines, however many documents share them.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tallyhall.llm import corpus
from tallyhall.llm.line_runs import PADDING, find_shortest_runs
from tallyhall.llm.patience import align_with_moves
from tallyhall.llm.tasks import Columns, map_partitions
from tallyhall.operators.columns import compute_once
from tallyhall.operators.joins import lookup_join, skew_join
from tallyhall.scratch import spool, workspace

MIN_BLOCK_CHARS = 50
SECTION_LINES = 512

_PAIR_BATCH_SIZE = 256
_RUN_BATCH_SIZE = 8192


def find_common_blocks(
    docs: DataFrame,
    min_chars: int = MIN_BLOCK_CHARS,
    section_lines: int = SECTION_LINES,
) -> DataFrame:
    """Find blocks of lines that also occur in an earlier document.

    Each row is a block of `n_lines` lines, starting at the zero-based `line` of `doc_id`, that matches
    the lines starting at `source_line` of `source_id`. The source has the smaller id. Texts are split
    on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. A block
    needs at least `min_chars` characters, since short lines match by chance. A line belongs to a block
    if and only if it is part of a run of at least that length that also occurs in an earlier document;
    repeats within one document do not count. Blocks may overlap. Null and empty texts have no blocks.

    Texts are never truncated. Rows are deduplicated by id, keeping the maximum text. Rows with a null
    id and extra columns are ignored, and empty input returns an empty result.
    """
    texts = corpus.texts(docs)
    min_chars = max(min_chars, 1)
    content = btrim("content", lit(PADDING))
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "content")
    )
    section = floor(col("line") / section_lines).alias("section")
    digest = unhex(md5(content)).alias("digest")
    chars = length(content).alias("chars")
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(lines.select("doc_id", "line", section, digest, chars))
        sorted_lines = sort_array(collect_list(struct("line", "digest", "chars")))
        sections = lines.groupBy("doc_id", "section").agg(sorted_lines.alias("lines"))
        sections = materialize(
            sections.select("doc_id", "section", "lines.digest", "lines.chars")
        )
        sources = sections.drop("chars").toDF(
            "source_id", "source_section", "source_digest"
        )
        pairs = skew_join(
            _find_candidate_sections(lines, min_chars),
            sources,
            ["source_id", "source_section"],
        )
        aligned = _align_section_pairs(
            skew_join(pairs, sections, ["doc_id", "section"]), section_lines
        )
        blocks = _merge_across_sections(aligned).filter(col("chars") >= min_chars)
        return spool(
            _drop_contained_blocks(
                blocks.unionByName(
                    _find_repeated_runs(
                        materialize(_extract_line_runs(texts, min_chars))
                    )
                )
            )
        )


def delete_blocks(
    docs: DataFrame, blocks: DataFrame, drop_emptied: bool = False
) -> DataFrame:
    """Remove the lines covered by `blocks`, keeping the same columns and updating `n_chars` if present.

    With `drop_emptied`, documents left with only whitespace are dropped. Documents without blocks are
    always returned unchanged, including those with null or empty text.
    """
    bounds = struct(
        col("line").alias("first"), (col("line") + col("n_lines") - 1).alias("last")
    )
    delete_ranges = blocks.groupBy("doc_id").agg(collect_set(bounds).alias("cuts"))
    # Rename the input columns to their positions to avoid collisions with the columns added here.
    columns = {name: col(str(index)) for index, name in enumerate(docs.columns)}
    df = corpus.deduplicate_by_id(docs).toDF(*map(str, range(len(columns))))
    df = lookup_join(
        df.withColumn("doc_id", columns["doc_id"].cast("long")),
        spool(delete_ranges),
        ["doc_id"],
        "left",
    )

    has_deletions = col("cuts").isNotNull()
    deleted_lines = flatten(
        transform("cuts", lambda span: sequence(span["first"], span["last"]))
    )
    remaining_lines = array_except(sequence(lit(0), size("lines") - 1), deleted_lines)
    remaining_text = array_join(
        transform(remaining_lines, lambda line: col("lines")[line]), "\n"
    )
    df = compute_once(df, lines=when(has_deletions, split(columns["text"], "\n")))
    df = compute_once(df, text=when(has_deletions, remaining_text))
    if drop_emptied:
        df = df.filter(~has_deletions | col("text").rlike(r"\S"))

    for name, value in (("text", col("text")), ("n_chars", length("text"))):
        if name in columns:
            columns[name] = when(
                has_deletions, value.cast(docs.schema[name].dataType)
            ).otherwise(columns[name])
    return df.select(*[value.alias(name) for name, value in columns.items()])


def _find_candidate_sections(lines: DataFrame, min_chars: int) -> DataFrame:
    """Find the sections of earlier documents to align each section with.

    Rarity is relative, so it does not depend on corpus size. Within a run of previously seen lines, a
    line seeds a pair with its first occurrence if it is at least as rare as its neighbours or is long
    enough to be a block by itself. Blank and boilerplate lines therefore seed no pairs, but are still
    aligned along with the surrounding lines.
    """
    first_occurrence = F.min(struct("doc_id", "section")).alias("first")
    shared = (
        lines.groupBy("digest")
        .agg(first_occurrence, count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    duplicates = skew_join(lines, shared, ["digest"]).filter(
        col("first.doc_id") < col("doc_id")
    )
    duplicates = duplicates.withColumn(
        "run",
        col("line") - row_number().over(Window.partitionBy("doc_id").orderBy("line")),
    )

    neighbour_window = (
        Window.partitionBy("doc_id", "run", "section")
        .orderBy("line")
        .rowsBetween(-1, 1)
    )
    is_rare = col("holders") == F.min("holders").over(neighbour_window)
    is_long_run = F.sum("chars").over(Window.partitionBy("doc_id", "run")) >= min_chars
    seeds = duplicates.withColumn(
        "is_seed", is_long_run & (is_rare | (col("chars") >= min_chars))
    ).filter("is_seed")
    # A block may extend into the adjacent sections of the source document.
    nearby_section = explode(
        sequence(greatest(col("first.section") - 1, lit(0)), col("first.section") + 1)
    )
    source_columns = [
        col("first.doc_id").alias("source_id"),
        nearby_section.alias("source_section"),
    ]
    return seeds.select("doc_id", "section", *source_columns).distinct()


def _align_section_pairs(pairs: DataFrame, section_lines: int) -> DataFrame:
    """Align each pair of sections and return the matching blocks. `shift` is the offset from a line to its source line."""

    def extract_blocks(pair: dict) -> Iterator[tuple[int, ...]]:
        line = pair["section"] * section_lines
        source_line = pair["source_section"] * section_lines
        matches = enumerate(align_with_moves(pair["digest"], pair["source_digest"]))
        keyed_matches = (
            (pos - index, source_pos - pos, pos) for index, (pos, source_pos) in matches
        )
        for (_, shift), block in groupby(keyed_matches, lambda match: match[:2]):
            positions = [pos for _, _, pos in block]
            chars = sum(pair["chars"][pos] for pos in positions)
            yield pair["doc_id"], pair["source_id"], line + positions[
                0
            ], source_line - line + shift, len(positions), chars

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _PAIR_BATCH_SIZE):
                blocks = [
                    block
                    for pair in batch.slice(start, _PAIR_BATCH_SIZE).to_pylist()
                    for block in extract_blocks(pair)
                ]
                if blocks:
                    yield map(list, zip(*blocks))

    return map_partitions(
        pairs,
        align_partition,
        "doc_id long, source_id long, line int, shift int, n_lines int, chars long",
    )


def _merge_across_sections(aligned: DataFrame) -> DataFrame:
    """Merge blocks that were split at section boundaries."""
    diagonal_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy("line")
    lines_skipped = (
        col("line") + col("n_lines") - F.sum("n_lines").over(diagonal_window)
    )
    aggs = [
        F.min("line").alias("line"),
        F.sum("n_lines").cast("int").alias("n_lines"),
        F.sum("chars").alias("chars"),
    ]
    blocks = (
        aligned.withColumn("block", lines_skipped)
        .groupBy("doc_id", "source_id", "shift", "block")
        .agg(*aggs)
    )
    source_line = (col("line") + col("shift")).alias("source_line")
    return blocks.select("doc_id", "line", "n_lines", "chars", "source_id", source_line)


def _extract_line_runs(texts: DataFrame, min_chars: int) -> DataFrame:
    """Extract the minimal multi-line runs that qualify as blocks. `_find_candidate_sections` covers single lines."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            docs = zip(batch["doc_id"].to_pylist(), batch["text"])
            runs = (
                (doc_id, *run)
                for doc_id, text in docs
                for run in find_shortest_runs(text.as_py(), min_chars)
            )
            for run_batch in batched(runs, _RUN_BATCH_SIZE):
                yield map(list, zip(*run_batch))

    return map_partitions(
        texts,
        extract_runs,
        "doc_id long, line int, n_lines int, offset int, chars int, digest binary",
    )


def _find_repeated_runs(runs: DataFrame) -> DataFrame:
    """Return runs seen in an earlier document as blocks, merging those that overlap or are adjacent in both documents."""
    first_occurrence = F.min(struct("doc_id", "line")).alias("first")
    shared = runs.groupBy("digest").agg(
        first_occurrence, F.max("doc_id").alias("last_id")
    )
    shared = shared.filter(col("first.doc_id") < col("last_id"))
    duplicates = skew_join(runs, shared, ["digest"]).filter(
        col("first.doc_id") < col("doc_id")
    )
    duplicates = duplicates.withColumns(
        {"source_id": col("first.doc_id"), "shift": col("first.line") - col("line")}
    )

    diagonal_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy(
        "line", "n_lines"
    )
    duplicates = duplicates.withColumn(
        "is_apart", col("line") > _max_preceding_end(diagonal_window)
    )
    duplicates = duplicates.withColumn(
        "block", count_if("is_apart").over(diagonal_window)
    )
    aggs = [
        F.min("line").alias("line"),
        (F.max(col("line") + col("n_lines")) - F.min("line")).alias("n_lines"),
        (F.max(col("offset") + col("chars")) - F.min("offset")).alias("chars"),
        F.min("first.line").alias("source_line"),
    ]
    return (
        duplicates.groupBy("doc_id", "source_id", "shift", "block")
        .agg(*aggs)
        .drop("shift", "block")
    )


def _drop_contained_blocks(blocks: DataFrame) -> DataFrame:
    """Drop blocks that duplicate or are contained in another block with the same source and line offset."""
    diagonal_window = Window.partitionBy(
        "doc_id", "source_id", col("source_line") - col("line")
    )
    extends_coverage = col("line") + col("n_lines") > _max_preceding_end(
        diagonal_window.orderBy("line", desc("n_lines"))
    )
    return (
        blocks.withColumn("goes_further", extends_coverage)
        .filter("goes_further")
        .drop("goes_further")
    )


def _max_preceding_end(window: WindowSpec) -> Column:
    """Return the maximum exclusive end line of the preceding blocks in the window, or 0 if there are none."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.max(col("line") + col("n_lines")).over(preceding), lit(0))
