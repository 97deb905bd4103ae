"""Test the wavelet matrix against NumPy arrays, and the token store with an exact round trip. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallyhall.llm import tokens
from tallyhall.llm.token_store import TokenStore
from tallyhall.llm.wavelet import WaveletMatrix
from tests.llm import made_up
from tests.llm.test_tokens_and_packing import reference_token_ids
from tests.support import MULTI_PARTITION_NON_UTC_CONF, sorted_rows, settings


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 128, 70_000])
@pytest.mark.parametrize("symbols", [1, 2, 256, 257, 100_000])
def test_access_count_and_occurrences_match_linear_scan(length, symbols):
    values = (
        np.random.default_rng(length)
        .integers(0, symbols, length)
        .astype(tokens.TOKEN_DTYPE)
        * 3
    )
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for token in [*values[:5], *values[-1:], 1]:
        assert matrix.count(token) == np.count_nonzero(values == token)
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(values == token).tolist()
        )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write a multi-shard store and return it with the expected `(doc_id, offset, token)` at each position."""
    rng = random.Random(3)
    path = str(tmp_path_factory.mktemp("store"))
    rows = [
        (doc_id, made_up.random_text(rng, rng.randrange(60)))
        for doc_id in rng.sample(range(999), 300)
    ]
    rows += made_up.edge_case_rows()
    with settings(spark, MULTI_PARTITION_NON_UTC_CONF):
        store = TokenStore.write(
            made_up.create_documents_df(spark, rows),
            path,
            tokens.default_tokenizer_path(),
            0,
            shard_tokens=4000,
        )
    texts = made_up.documents(rows)
    encoded = zip(texts, reference_token_ids(texts.values(), 0))
    return store, [
        (doc_id, offset, token)
        for doc_id, ids in encoded
        for offset, token in enumerate(ids)
    ]


def test_documents_round_trip_in_id_order_from_compact_shards(written):
    store, expected = written
    actual = []
    for doc_id, start, n_tokens, ids in sorted_rows(store.documents()):
        assert (start, n_tokens) == (len(actual), len(ids) // 4)
        actual += [
            (doc_id, *entry)
            for entry in enumerate(np.frombuffer(ids, tokens.TOKEN_DTYPE).tolist())
        ]
    assert actual == expected
    shards = list(Path(store.path, "shards").glob("part-*"))
    assert len(shards) > 4 and sum(
        shard.stat().st_size for shard in shards
    ) < 1.2 * len(expected)


def test_store_supports_range_reads_counts_and_phrase_search(written):
    store, expected = written
    assert sorted_rows(store.between(3990, 9000)) == [
        (pos, expected[pos][0], expected[pos][2]) for pos in range(3990, 9000)
    ]
    assert store.between(len(expected), len(expected) + 5).isEmpty()

    token_ids = [token for _, _, token in expected]
    phrase = token_ids[100:102]
    counts = Counter(token_ids)
    assert dict(sorted_rows(store.count([0, 50_000, *phrase]))) == {
        token: counts[token] for token in (0, 50_000, *phrase)
    }
    match_positions = [
        pos for pos in range(len(token_ids)) if token_ids[pos : pos + 2] == phrase
    ]
    assert sorted_rows(store.find(phrase)) == [
        (pos, *expected[pos][:2]) for pos in match_positions
    ]
    assert store.find([0, 0]).isEmpty()


def test_write_fails_if_store_exists(written, spark):
    with pytest.raises(AnalysisException):
        TokenStore.write(
            made_up.create_documents_df(spark, []),
            written[0].path,
            tokens.default_tokenizer_path(),
            0,
        )
