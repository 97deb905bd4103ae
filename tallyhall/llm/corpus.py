"""Prepare input tables for the operators: one row per id, partitioned across the cluster."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tallyhall.operators.joins import lookup_join, skew_join
from tallyhall.scratch import Spool, spool

BROADCAST_IDS = 1_000_000


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum `content_col` value for each id.

    The duplicate check reads only the id column. A table without duplicates is not shuffled, unless it
    has so few partitions that most cores would be idle. If at most `BROADCAST_IDS` ids are duplicated,
    only their rows are shuffled.
    """
    rows = rows.filter(col(id_col).isNotNull())
    ids = rows.select(id_col, spark_partition_id().alias("task"))
    num_duplicate_ids, num_partitions = (
        ids.groupBy(id_col)
        .agg(count("*").alias("rows"), F.min("task").alias("task"))
        .agg(count_if(col("rows") > 1), approx_count_distinct("task"))
        .first()
    )
    if num_duplicate_ids > BROADCAST_IDS:
        rows = _select_max_per_id(rows, id_col, content_col)
    elif num_duplicate_ids:
        duplicate_ids = broadcast(
            spool(rows.groupBy(id_col).count().filter(col("count") > 1).select(id_col))
        )
        unique_rows, duplicate_rows = (
            rows.join(duplicate_ids, id_col, how).select(*get_quoted_columns(rows))
            for how in ("anti", "semi")
        )
        rows = unique_rows.union(
            _select_max_per_id(duplicate_rows, id_col, content_col)
        )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, id_col)
        if 2 * num_partitions <= parallelism
        else rows
    )


def _select_max_per_id(rows: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Keep the row with the maximum `content_col` value per id, breaking ties deterministically by row hash."""
    row_struct = struct("*")
    ranked = rows.select(
        id_col,
        row_struct.alias("row"),
        struct(content_col, md5(to_json(row_struct))).alias("rank"),
    )
    return spool(
        ranked.groupBy(id_col).agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def texts(docs: DataFrame) -> DataFrame:
    """Return a non-null `doc_id` and `text` for each document, replacing invalid UTF-8 with U+FFFD."""
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_docs`, preserving all columns."""
    excluded_ids = spool(
        excluded_docs.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    )
    return lookup_join(
        deduplicate_by_id(docs), excluded_ids, ["doc_id"], "anti"
    ).select(*get_quoted_columns(docs))


def get_quoted_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, quoted with backticks so that their names may contain special characters."""
    return [col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, chosen by the hash of `key`. Scans the input twice.

    A plain limit would send up to `limit` rows from every partition to a single task. Filtering on the
    hash first reduces that to little more than the sample itself.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    fraction = (limit + 6 * math.sqrt(limit) + 20) / max(rows.count(), 1)
    return rows.filter(key_hash <= fraction * 2**63).orderBy(key_hash).limit(limit)


def find_exact_duplicates(
    rows: DataFrame, content: Column, materialize: Spool
) -> DataFrame:
    """Return each `id` with the minimum id (`original`) and count (`copies`) of the rows with the same content."""
    digests = materialize(rows.select("id", unhex(sha2(content, 256)).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    return skew_join(digests, groups, ["digest"]).drop("digest")
