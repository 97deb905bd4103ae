"""Queries that run each operator with its production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from tallyhall import files
from tallyhall.llm import (
    corpus,
    decontamination,
    embeddings,
    jaccard,
    lines,
    packing,
    pii,
    repeats,
    sharding,
    toxicity,
)
from tallyhall.llm.pii_rules import KINDS
from tallyhall.llm.token_store import TokenStore
from tallyhall.llm.tokens import default_tokenizer_path
from tallyhall.scratch import get_scratch_root

SHARDS = 24
PACKED_END_ID = 2
STORED_END_ID = 0
TOXIC_SCORE = 0.5
HOLDOUT_MODULUS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    pieces = packing.tokenize_into_pieces(
        read(spark, data_dir, "documents"), default_tokenizer_path(), PACKED_END_ID
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def wavelet_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's position, length and checksum."""
    path = files.create_temp_folder(spark, get_scratch_root(spark))
    store = TokenStore.write(
        read(spark, data_dir, "documents"),
        path,
        default_tokenizer_path(),
        STORED_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of nearly equal byte size."""
    assigned = sharding.assign_shards(
        read(spark, data_dir, "documents"), SHARDS, text_crc32=crc32("text")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and minimum edit distance."""
    docs = read(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min("edits").alias("fewest_edits")
    )
    doc_stats = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(match_stats, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    return doc_stats.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "fewest_edits"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and spans of each document's email addresses, IP addresses, card numbers and phone numbers."""

    def serialize_spans(spans: Column) -> Column:
        kinds = lit(list(KINDS))
        ranked = transform(
            spans,
            lambda span: struct(array_position(kinds, span.kind), span.alias("span")),
        )
        sorted_spans = sort_array(ranked)["span"]
        return array_join(
            transform(
                sorted_spans,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("standard", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read(spark, data_dir, "documents")
    return pii.find_personal_data(
        docs, pii.train_model(pii.label_by_patterns(docs))
    ).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(serialize_spans(col("standard")), 256).alias("base_sha256"),
        serialize_spans(concat("standard", "learned")).alias("spans"),
    )


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard.near_duplicates(read(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by previously seen 100-byte substrings, and a checksum of the rest."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines shared with earlier documents and return each text with its removed character count."""
    docs = corpus.texts(read(spark, data_dir, "documents"))
    deduplicated = lines.delete_blocks(
        docs.withColumn("chars_before", length("text")), lines.find_common_blocks(docs)
    )
    removed_chars = (col("chars_before") - length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        (removed_chars > 0).alias("changed"),
        removed_chars.alias("n_removed_chars"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest labelled example. A fifth of the labels are held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    labels = read(spark, data_dir, "labels").filter(~is_held_out)
    scores = toxicity.score_toxicity(read(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    evidence = to_json(get("neighbours", 0)).alias("evidence")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, evidence
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and link count, at a cosine similarity threshold of 0.95."""
    return embeddings.find_near_duplicates(read(spark, data_dir, "embeddings"))


QUERIES = (
    benchmark_decontamination,
    best_fit_packing,
    personal_data,
    shingle_near_duplicates,
    repeated_substrings,
    aligned_line_dedup,
    wavelet_token_store,
    embedding_near_duplicates,
    toxicity_scores,
    balanced_shards,
)
