"""Tests for deduplicating documents by id. All texts are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tallyhall.llm import corpus
from tests.llm import made_up


@pytest.fixture
def rows():
    return [
        *((doc_id, f"text {doc_id}") for doc_id in range(200)),
        *[(7, "text 70")] * 100,
        *made_up.edge_case_rows(),
    ]


@pytest.mark.parametrize("broadcast_ids", [0, corpus.BROADCAST_IDS])
def test_keeps_max_text_per_id_with_and_without_broadcast(
    scattered, monkeypatch, rows, broadcast_ids
):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", broadcast_ids)
    docs = made_up.create_documents_df(scattered, rows).select(
        lit(1).alias("count"), "*"
    )
    deduplicated_docs = corpus.deduplicate_by_id(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert sorted(
        (row.doc_id, row.text or "") for row in deduplicated_docs.collect()
    ) == list(made_up.documents(rows).items())


def test_spools_only_rows_with_duplicate_ids(spark, monkeypatch, rows):
    original_spool, row_counts = corpus.spool, []

    def counting_spool(df):
        row_counts.append(df.count())
        return original_spool(df)

    monkeypatch.setattr(corpus, "spool", counting_spool)
    corpus.deduplicate_by_id(made_up.create_documents_df(spark, rows))
    assert set(row_counts) == {3}
