"""Tests for benchmark contamination detection against a full edit distance matrix. All data is synthetic."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhall.llm.cgk import ItemIndex, find_best_substring_match
from tallyhall.llm.decontamination import (
    MAX_EDITS,
    MIN_WORDS,
    TARGET_RECALL,
    find_contamination,
)
from tests.llm import made_up
from tests.support import create_df, sorted_rows

ITEMS_SCHEMA = "item_id long, text string, doc_id string"


def reference_closest_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(zip(row, range(len(row))))


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_substring_match(pattern, text) == reference_closest_match(
        pattern, text
    )


def test_meets_recall_at_max_edit_distance_without_false_positives():
    rng = random.Random(11)
    items = [made_up.random_text(rng, rng.randint(12, 50)) for _ in range(100)]
    index = ItemIndex(pa.array(items), MAX_EDITS, MIN_WORDS, TARGET_RECALL)
    texts, expected = [], set()
    for row in range(900):
        item = items[row % 100]
        max_edits = len(item.split()) // 4
        mutated_item = made_up.mutate_text(rng, item, max_edits + (row >= 700))
        texts.append(
            f"{made_up.random_text(rng, rng.randrange(9))} {mutated_item} {made_up.random_text(rng, rng.randrange(9))}"
        )
        if (
            edits := reference_closest_match(item.split(), texts[-1].split())[0]
        ) <= max_edits:
            expected.add((row, row % 100, edits))
    matches = {match[:3] for match in index.search(pa.array(texts))}
    assert matches <= expected
    assert len(matches) >= 0.99 * len(expected) and index.recall >= TARGET_RECALL


def test_finds_exact_matches_of_any_length():
    items = [
        " ".join(f"i{size}w{word}" for word in range(size))
        for size in (*range(1, 20), 3000)
    ]
    index = ItemIndex(pa.array(items), Fraction(0), min_words=1, target=0.0)
    matches = index.search(pa.array([f"before {item} after" for item in items]))
    assert sorted(matches) == [
        (row, row, 0, 1, 1 + len(item.split())) for row, item in enumerate(items)
    ]


def test_handles_casing_punctuation_edge_cases_and_multi_block_benchmark(spark):
    question = "Which made-up river flows through the große Stadt of Élan in spring?"
    number_words = "one two three four five six seven eight"
    items = [
        (1, question),
        (1, question),
        (2, number_words),
        (3, "too short"),
        (4, None),
        (5, ""),
        (None, "a b c d e"),
    ]
    rows = [
        (1, f"Quiz: “{question.upper()}”!! too short"),
        (2, question.replace("river", "stream").replace(" in ", " \n")),
        (3, "one two three four"),
        (4, "five six seven eight a b c d e"),
        (
            5,
            f"{made_up.random_text(random.Random(12), 200_000)} {number_words.replace('two', 'too')} {number_words} {number_words}",
        ),
        *made_up.edge_case_rows(),
    ]
    docs = made_up.create_documents_df(spark, rows)
    benchmark = create_df(spark, [(*item, "") for item in items], ITEMS_SCHEMA)
    matches = find_contamination(docs, benchmark, block_bytes=80)
    assert sorted_rows(matches) == [
        (1, 1, 0, 1, 14),
        (2, 1, 2, 0, 12),
        (4, None, 0, 4, 9),
        (5, 2, 0, 200_008, 200_016),
    ]
    assert find_contamination(docs, benchmark.limit(0)).isEmpty()


def test_matches_long_items_with_few_words_verbatim(spark):
    chinese = "春天哪条河流经过虚构的城市？"
    thai = "แม่น้ำสายใดไหลผ่านเมือง"
    clauses = "甲乙,丙丁,戊己,庚辛,壬癸,子丑,寅卯"
    items = [
        (1, "Define pseudo-fluvial thermodynamics"),
        (2, chinese),
        (3, thai),
        (4, clauses),
        (5, "a b c d e f g"),
    ]
    rows = [
        (1, "Now DEFINE pseudo fluvial thermodynamics! a b x d e f g"),
        (
            2,
            "Define pseudo-glacial thermodynamics. Redefine pseudo-fluvial thermodynamics.",
        ),
        (3, f"第一题 请问{chinese}请回答 {chinese}"),
        (4, f"คำถาม{thai}ครับ"),
        (5, f"前文{clauses}后文"),
        (6, chinese.replace("河流", "道路")),
        *made_up.edge_case_rows(),
    ]
    matches = find_contamination(
        made_up.create_documents_df(spark, rows),
        create_df(spark, [(*item, "") for item in items], ITEMS_SCHEMA),
    )
    assert sorted_rows(matches) == [
        (1, 1, 0, 1, 5),
        (1, 5, 1, 5, 12),
        (3, 2, 0, 1, 2),
        (4, 3, 0, 0, 1),
        (5, 4, 0, 0, 7),
    ]


def test_skips_short_items_with_warning_unless_min_bytes_is_lowered(spark):
    docs = made_up.create_documents_df(
        spark, [(1, "yes it is too short"), (2, "大河流")]
    )
    benchmark = create_df(
        spark,
        [(1, "Yes", ""), (2, "too short", ""), (3, "河", ""), (4, "?!", "")],
        ITEMS_SCHEMA,
    )
    with pytest.warns(UserWarning, match="not searched .*: 4$"):
        assert find_contamination(docs, benchmark, block_bytes=8).isEmpty()
    with pytest.warns(UserWarning, match="not searched .*: 1$"):
        assert sorted_rows(find_contamination(docs, benchmark, min_bytes=0)) == [
            (1, 1, 0, 0, 1),
            (1, 2, 0, 3, 5),
            (2, 3, 0, 0, 1),
        ]
