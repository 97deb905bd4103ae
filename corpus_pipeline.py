"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. Null or empty text is never flagged as toxic, duplicate or contaminated, so it passes every
filter and is packed as just the end-of-document token. See `tallyhall.llm` for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhall.llm import corpus, decontamination, jaccard, lines, packing, toxicity
from tallyhall.llm.queries import PACKED_END_ID, TOXIC_SCORE, read
from tallyhall.llm.tokens import default_tokenizer_path
from tallyhall.scratch import spool, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as likely toxic based on their nearest labelled examples."""
    scores = toxicity.score_toxicity(docs, read(spark, sf_dir, "labels"))
    return corpus.exclude_documents(docs, scores.filter(col("score") >= TOXIC_SCORE))


def delete_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in earlier documents, and drop any document this empties."""
    return lines.delete_blocks(docs, lines.find_common_blocks(docs), drop_emptied=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the lowest ID in each cluster of near duplicates."""
    clusters = jaccard.near_duplicates(docs)
    return corpus.exclude_documents(
        docs, clusters.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return corpus.exclude_documents(
        docs, decontamination.find_contamination(docs, read(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token IDs and position in a sequence."""
    pieces = packing.tokenize_into_pieces(docs, default_tokenizer_path(), PACKED_END_ID)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with workspace(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return spool(last_stage(spark, docs, sf_dir))
