"""Test the queries on sample and empty tables, and the pipeline on a synthetic corpus with injected cases."""

import hashlib
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhall.llm import queries, sql, tokens
from tallyhall.llm.__main__ import main
from tests.llm import made_up
from tests.llm.test_pii import plain_spans
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_tokens_and_packing import reference_token_ids
from tests.llm.test_toxicity import TOXIC_WORDS
from tests.support import roc_auc, assert_same_table, create_df, settings


def run_all_queries(spark, data_dir):
    """Run the pipeline and all queries concurrently, since query planning is single-threaded."""
    with ThreadPoolExecutor(4) as pool:
        jobs = [corpus_pipeline.run, *queries.QUERIES]
        return dict(
            zip(jobs, pool.map(lambda query: query(spark, data_dir).toArrow(), jobs))
        )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return made_up.documents(
        pd.read_parquet(f"{sample_dir}/documents.parquet")[["doc_id", "text"]].values
    )


def index_by_doc_id(table):
    return table.to_pandas().set_index("doc_id").sort_index()


def test_empty_input_returns_no_rows_with_same_column_types(
    spark, sample_dir, results, tmp_path
):
    for name in ("documents", "embeddings", "labels", "benchmark"):
        queries.read(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for query, table in run_all_queries(spark, str(tmp_path)).items():
        assert (table.num_rows, table.schema.types) == (0, results[query].schema.types)


def test_token_and_text_checksums_match_reference(results, texts):
    def compute_crc32(ids):
        return zlib.crc32(np.array(ids, tokens.TOKEN_DTYPE).tobytes())

    ids_by_doc = dict(zip(texts, reference_token_ids(texts.values(), 2)))
    stored = index_by_doc_id(results[queries.wavelet_token_store])
    assert stored.ids_crc32.tolist() == [
        compute_crc32([*token_ids[:-1], 0]) for token_ids in ids_by_doc.values()
    ]
    pieces = results[queries.best_fit_packing].to_pandas()
    assert all(
        row.ids_crc32
        == compute_crc32(ids_by_doc[row.doc_id][row.start :][: row.length])
        for row in pieces.itertuples()
    )
    assert (
        pieces.sequence_id.nunique() < 1.005 * sum(map(len, ids_by_doc.values())) / 1024
    )
    sharded = index_by_doc_id(results[queries.balanced_shards])
    assert sharded.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]


def test_repeated_substring_and_pii_digests_match_reference(results, texts):
    assert list(index_by_doc_id(results[queries.repeated_substrings]).itertuples()) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(texts, 100)
    ]
    for row, text in zip(
        index_by_doc_id(results[queries.personal_data]).itertuples(),
        texts.values(),
        strict=True,
    ):
        expected_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_near_duplicates_match_reference_sql(results, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.SHINGLE_CLASSES_SQL).to_arrow_table()
    assert_same_table(results[queries.shingle_near_duplicates], expected)


def test_detects_contamination_and_held_out_toxicity_in_sample(
    results, texts, sample_dir
):
    benchmark_items = pd.read_parquet(
        f"{sample_dir}/benchmark.parquet"
    ).text.str.casefold()
    contains_item = pd.Series(
        {
            doc_id: any(item in text.casefold() for item in benchmark_items)
            for doc_id, text in texts.items()
        }
    )
    flagged = index_by_doc_id(results[queries.benchmark_decontamination]).contaminated
    assert (
        contains_item.any()
        and flagged[contains_item].all()
        and flagged[~contains_item].mean() < 0.005
    )

    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").set_index("doc_id")
    held_out = (
        index_by_doc_id(results[queries.toxicity_scores])
        .join(labels, how="inner")
        .query("held_out")
    )
    assert roc_auc(held_out.toxic == 1, held_out.score) > 0.8
    assert (held_out.toxic == held_out.predicted).mean() > 0.95


def test_cli_writes_query_result(spark, sample_dir, texts, tmp_path):
    main(["balanced_shards", sample_dir, "--output", f"{tmp_path}/shards"])
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(texts)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(22)
    clean = {
        doc_id: f"{made_up.random_text(rng, 80)}\n{made_up.random_text(rng, 20)}"
        for doc_id in range(150)
    }
    toxic = {
        doc_id: f"{made_up.random_text(rng, 60)} {' '.join(rng.sample(TOXIC_WORDS, 3))}"
        for doc_id in range(200, 240)
    }
    benchmark_item = made_up.random_text(rng, 30)
    unique_line = made_up.random_text(rng, 40)
    injected = {
        300: clean[0],
        301: f"{unique_line}\n{clean[1]}",
        302: "\n".join(f"{line} x" for line in clean[2].split("\n")),
        303: f"{made_up.random_text(rng, 50)} {made_up.mutate_text(rng, benchmark_item, 3)}",
    }
    rows = [*(clean | toxic | injected).items(), *made_up.edge_case_rows()]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic] if doc_id % 4
    ]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(spark, [(1, benchmark_item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs_df = made_up.create_documents_df(spark, rows).withColumn(
        "n_chars", length("text")
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(made_up.documents(rows))
    (uppercase_duplicate_id,) = [doc_id for doc_id, text in rows if text == "ONE"]
    expected_removals = [set(toxic), {300}, {302, uppercase_duplicate_id}, {303}, set()]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for (name, stage), removed_ids in zip(
            corpus_pipeline.STAGES, expected_removals, strict=True
        ):
            assert docs_df.dtypes == expected_dtypes
            stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
            docs_df, remaining_ids = (
                spark.read.parquet(f"{tmp_path}/{name}"),
                remaining_ids - removed_ids,
            )
            assert {
                row.doc_id for row in docs_df.select("doc_id").collect()
            } == remaining_ids
    (piece,) = docs_df.where("doc_id = 301").collect()
    assert [
        np.frombuffer(piece.ids, tokens.TOKEN_DTYPE).tolist()
    ] == reference_token_ids([unique_line], 2)
