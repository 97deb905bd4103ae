"""Test that shards have balanced byte sizes and contiguous slots, even when one text dominates. All texts are synthetic."""

import random

import pytest

from tallyhall.llm import sharding
from tests.llm import made_up
from tests.support import sorted_rows


def assign_and_check_shards(spark, rows, num_shards):
    assignments = sharding.assign_shards(
        made_up.create_documents_df(spark, rows), num_shards
    ).toPandas()
    sizes = {
        doc_id: len(text.encode()) + 8
        for doc_id, text in made_up.documents(rows).items()
    }
    assert sorted(zip(assignments.doc_id, assignments["size"])) == list(sizes.items())
    target_bytes = sum(sizes.values()) / num_shards
    for shard in range(num_shards):
        shard_rows = assignments[assignments.shard == shard]
        assert sorted(shard_rows.slot) == list(range(len(shard_rows)))
        assert abs(shard_rows["size"].sum() - target_bytes) <= max(
            *sizes.values(), 0.001 * target_bytes
        )
    assert assignments.shard.between(0, num_shards - 1).all()
    return assignments.set_index("doc_id").shard


def test_only_large_duplicate_groups_are_split_across_shards(scattered):
    rng = random.Random(4)
    texts = [made_up.random_text(rng, rng.randrange(1, 60)) for _ in range(1500)]
    pairs = [f"pair {doc_id // 2}" for doc_id in range(400)]
    shard_by_doc = assign_and_check_shards(
        scattered,
        list(enumerate(pairs + [texts[0] * 2] * 1500 + [""] * 1500 + texts)),
        7,
    )
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id + 1] for doc_id in range(0, 400, 2)
    )
    assert shard_by_doc[list(range(400, 1900))].nunique() > 1


@pytest.mark.parametrize("shards", [1, 24])
def test_handles_edge_case_rows_and_fewer_documents_than_shards(spark, shards):
    assign_and_check_shards(spark, made_up.edge_case_rows(), shards)


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    sharding.write_shards(
        made_up.create_documents_df(spark, rows), f"{tmp_path}/shards", 3
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert (
        sorted_rows(spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text"))
        == rows
    )
