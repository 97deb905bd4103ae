"""Test the run-length index and substring deduplication against a brute-force set of windows. All texts are synthetic."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm import repeats
from tallyhall.llm.arrays import get_binary_buffers, find_true_runs
from tallyhall.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm import made_up


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 255]), max_size=200))
def test_suffixes_are_sorted(symbols):
    text = bytes([*symbols, 0])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\x00é", max_size=40), min_size=1, max_size=6),
    st.integers(1, 12),
)
def test_matching_statistics_and_window_classification_match_brute_force(
    strings, width
):
    index = RunLengthIndex(*get_binary_buffers(pa.array(strings)))
    encoded = zip(index.starts, map(str.encode, strings))
    suffixes = {
        start + offset: text[offset:]
        for start, text in encoded
        for offset in range(len(text))
    }
    match_positions, match_lengths = index.matching_statistics(width)
    is_repeat, is_new = index.classify_windows(width)
    seen = set()
    for position, suffix in suffixes.items():
        assert match_lengths[position] == len(
            os.path.commonprefix(
                [suffix[:width], suffixes.get(match_positions[position], b"")]
            )
        )
        is_full_window = len(suffix) >= width
        assert is_repeat[position] == (is_full_window and suffix[:width] in seen)
        assert is_new[position] == (is_full_window and suffix[:width] not in seen)
        seen.add(suffix[:width])


def test_duplicate_texts_add_at_most_two_runs():
    text = made_up.random_text(random.Random(8), 100)
    baseline_runs, runs_with_duplicates = (
        RunLengthIndex(*get_binary_buffers(pa.array([text] * copies))).runs
        for copies in (1, 200)
    )
    assert runs_with_duplicates <= baseline_runs + 2


def reference_remove_repeats(texts, width):
    seen = set()
    for doc_id, text in texts.items():
        data = text.encode()
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                repeat_mask[start : start + width] = True
            seen.add(data[start : start + width])
        yield doc_id, len(data), list(zip(*find_true_runs(repeat_mask))), np.frombuffer(
            data, np.uint8
        )[~repeat_mask].tobytes()


@pytest.mark.parametrize(
    ("width", "part_bytes"), [(100, repeats.PART_BYTES), (100, 1500), (12, 20_000)]
)
def test_remove_repeats_matches_brute_force_even_when_skewed_partitions_are_split(
    scattered, width, part_bytes
):
    rng = random.Random(9)
    passage = made_up.random_text(rng, 50)
    long_text = made_up.random_text(rng, 12_000)
    hex_text = rng.randbytes(150).hex()
    texts = [
        *[
            f"{made_up.random_text(rng, rng.randrange(20))} {passage} {made_up.random_text(rng, 20)}"
            for _ in range(120)
        ],
        *[made_up.mutate_text(rng, passage, 2) for _ in range(40)],
        *[passage] * 30,
        *["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)],
        *[
            (hex_text[period:][:period] * 101)[: 100 + period + extra]
            for period in (1, 7, 60)
            for extra in (-1, 0)
        ],
        *[
            f"<{hex_text[150:250]}>",
            f"[{hex_text[150:250]}]",
            f"({hex_text[150:249]})",
            hex_text[200:260],
            hex_text[260:],
        ],
        *[long_text, "shifted " + long_text[20_000:50_000]],
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *made_up.edge_case_rows()]
    result_df = repeats.remove_repeats(
        made_up.create_documents_df(scattered, rows), width, part_bytes
    )
    assert sorted(result_df.collect()) == list(
        reference_remove_repeats(made_up.documents(rows), width)
    )


@pytest.mark.parametrize("period", [1, 2, 7, 30, 60, 99])
def test_single_overlapping_repeat_produces_duplicate_anchor(period):
    text = (random.Random(period).randbytes(period).hex()[:period] * 101)[
        : 100 + period
    ]
    _, anchors = repeats._find_anchor_runs(
        *get_binary_buffers(pa.array([text])), width=100, anchor_bytes=32
    )
    assert len(anchors) > 1 and anchors[0] == anchors[-1]
