"""Test token IDs against the tokenizers library, and sequence packing against its lower bound. All texts are synthetic."""

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhall.llm import packing, tokens
from tallyhall.llm.bin_patterns import Pattern, plan_patterns
from tests.llm import made_up
from tests.support import sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"ab zé.,'s1\n\t\r\x1c\x7f\x85\xa0   　🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(texts, end_id, path=None):
    tokenizer = Tokenizer.from_file(path or tokens.default_tokenizer_path())
    return [
        [*encoding.ids, end_id]
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library_when_word_cache_overflows(
    name, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(6000)
    ]
    encoder, encoded = tokens.Encoder(path), []
    for batch_start in range(0, len(texts), 1500):
        ids, offsets = encoder.encode(
            pa.array(texts)[batch_start : batch_start + 1500], end_id=7
        )
        encoded += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert encoded == reference_token_ids(texts, 7, path)


def test_encoder_is_cached_until_idle_timeout(monkeypatch):
    path = tokens.default_tokenizer_path()
    cached_encoder = tokens.get_encoder(path)
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0)
    assert tokens.get_encoder(path) is cached_encoder
    time.sleep(1)
    assert tokens.get_encoder(path) is not cached_encoder


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9) | st.integers(1, 4)))
def test_plan_packs_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for lengths, repeats in plan_patterns(counts, 64):
        assert repeats > 0 and 0 < sum(lengths) <= 64
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == counts


def test_exact_complements_improve_on_best_fit():
    assert sorted(plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)) == [
        Pattern((27, 27, 23, 23), 300),
        Pattern((51, 26, 23), 600),
    ]


def test_plan_rejects_length_above_capacity():
    with pytest.raises(ValueError):
        plan_patterns({65: 1}, 64)


def bin_count_lower_bound(lengths, capacity):
    """Return the Martello-Toth bound: ignore pieces below a threshold, and count those leaving less free space as full bins."""
    return max(
        math.ceil(
            sum(
                capacity if size > capacity - threshold else size
                for size in lengths
                if size >= threshold
            )
            / capacity
        )
        for threshold in range(capacity // 2 + 1)
    )


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(scattered):
    rng, capacity = random.Random(2), 128
    exact_fit_rows = [
        (-1, "a" + " a" * (capacity - 2)),
        (-2, "a" + " a" * (2 * capacity - 2)),
    ]
    rows = [
        (doc_id, made_up.random_text(rng, rng.randrange(90))) for doc_id in range(500)
    ]
    rows += exact_fit_rows + made_up.edge_case_rows()
    pieces_df = packing.tokenize_into_pieces(
        made_up.create_documents_df(scattered, rows),
        tokens.default_tokenizer_path(),
        2,
        capacity,
    )
    packed_df = packing.pack(pieces_df, capacity)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, tokens.TOKEN_DTYPE)
        for row in packing.build_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset in sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == len(restored[doc_id]) and (piece == 0 or length == capacity)
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    texts = made_up.documents(rows)
    assert restored == dict(zip(texts, reference_token_ids(texts.values(), 2)))

    total_tokens = sum(map(len, restored.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        len(sequences)
        <= bin_count_lower_bound(
            [length for (length,) in sorted_rows(packed_df.select("length"))], capacity
        )
        + 2
    )
