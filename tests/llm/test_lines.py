"""Tests for patience alignment and duplicate block removal. All texts are synthetic."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, length, lit

from tallyhall.llm import lines
from tallyhall.llm.line_runs import find_shortest_runs
from tallyhall.llm.patience import align, align_with_moves
from tests.llm import made_up
from tests.support import sorted_rows


def test_alignment_anchors_on_unique_lines_before_frequent_lines():
    assert align("}}}ab", "ab}}}") == [(3, 0), (4, 1)]
    assert align("xa}}b}y", "}a}}b}") == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_align_is_monotonic_and_align_with_moves_matches_all_shared_lines(
    target, source
):
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for prev, curr in pairwise(align(target, source))
    )
    matches = align_with_moves(target, source)
    assert all(target[pos] == source[source_pos] for pos, source_pos in matches)
    assert [pos for pos, _ in matches] == [
        pos for pos, line in enumerate(target) if line in source
    ]


def test_finds_and_deletes_common_blocks(spark):
    notice = "This made-up notice is long enough to be a block all by itself."
    verse = "the first short line of verse\n\nthe second short line of verse"
    rows = [
        (1, f"Home\n{verse}\nown one\n{notice}"),
        (2, f"  {notice}\r\nown two\n{verse}\nend two\nHome"),
        (3, f"Home\n{verse}\nown one\n{notice}"),
        (4, "the first short line of verse\nown four"),
        (5, "\n".join([notice[::-1]] * 2)),
        (6, None),
        (7, ""),
    ]
    docs = made_up.create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    blocks = lines.find_common_blocks(docs)
    assert sorted_rows(blocks.drop("chars")) == [
        (2, 0, 1, 1, 5),
        (2, 2, 3, 1, 1),
        (3, 0, 6, 1, 0),
    ]

    deduplicated_docs = lines.delete_blocks(docs, blocks)
    expected = dict(rows) | {2: "own two\nend two\nHome", 3: ""}
    assert deduplicated_docs.dtypes == docs.dtypes
    assert sorted_rows(deduplicated_docs.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected.items()
    ]
    assert {
        row.doc_id
        for row in lines.delete_blocks(docs, blocks, drop_emptied=True).collect()
    } == {1, 2, 4, 5, 6, 7}


def test_blocks_match_source_and_cover_all_long_duplicate_lines_across_sections(
    scattered,
):
    rng = random.Random(10)
    boilerplate = [made_up.random_text(rng, 12), "Home", ""]
    texts = []
    for _ in range(150):
        doc_lines = [
            made_up.random_text(rng, rng.choice([2, 3, 12]))
            for _ in range(rng.randrange(30))
        ]
        for source in rng.sample(texts, min(len(texts), 2)):
            start, pos = rng.randrange(len(source)), rng.randint(0, len(doc_lines))
            doc_lines[pos:pos] = source[start : start + rng.randrange(15)]
        texts.append([rng.choice(boilerplate), *doc_lines])
    numbered_lines = [f"no. {number}" for number in range(40)]
    texts += [numbered_lines, ["a", "b", "c", *numbered_lines]]
    rows = [*enumerate(map("\n".join, texts)), *made_up.edge_case_rows()]
    lines_by_doc = {
        doc_id: text.split("\n") for doc_id, text in made_up.documents(rows).items()
    }

    docs = made_up.create_documents_df(scattered, rows)
    blocks, deleted = lines.find_common_blocks(docs, section_lines=7), set()
    for doc_id, start, count, chars, source_id, source_start in sorted_rows(blocks):
        block = lines_by_doc[doc_id][start : start + count]
        assert (
            source_id < doc_id
            and block == lines_by_doc[source_id][source_start : source_start + count]
        )
        assert chars == sum(map(len, block)) >= 50
        deleted |= {(doc_id, line) for line in range(start, start + count)}
    seen = set()
    for doc_id, doc_lines in lines_by_doc.items():
        assert all(
            (doc_id, pos) in deleted
            for pos, line in enumerate(doc_lines)
            if len(line) >= 50 and line in seen
        )
        seen |= set(doc_lines)

    remaining_texts = dict(
        sorted_rows(
            lines.delete_blocks(docs, blocks).select(
                "doc_id", coalesce("text", lit(""))
            )
        )
    )
    assert remaining_texts[len(texts) - 1] == "a\nb\nc"
    for doc_id, doc_lines in lines_by_doc.items():
        assert remaining_texts.pop(doc_id) == "\n".join(
            line for pos, line in enumerate(doc_lines) if (doc_id, pos) not in deleted
        )
    assert not remaining_texts


def test_finds_block_whose_lines_first_appear_in_separate_documents(spark):
    line_a, line_b = "a" * 30, "b" * 30
    rows = [
        (1, line_a),
        (2, line_b),
        *[(doc_id, f"{line_a}\n{line_b}") for doc_id in (3, 4, 5)],
    ]
    assert sorted_rows(
        lines.find_common_blocks(made_up.create_documents_df(spark, rows))
    ) == [(4, 0, 2, 60, 3, 0), (5, 0, 2, 60, 3, 0)]


@pytest.mark.parametrize("section_lines", [3, lines.SECTION_LINES])
def test_block_coverage_matches_brute_force(scattered, section_lines):
    rng = random.Random(13)
    line_pool = [
        "",
        " \t",
        "}",
        "é" * 9,
        "b" * 17,
        "c" * 24,
        "d" * 25,
        f" {'d' * 25}\r",
        "e" * 49,
        "f" * 50,
        "g" * 70,
    ]
    passage = [f"verse {number}" for number in range(40)]
    texts = [[line] for line in (*line_pool, *passage)] + [
        rng.choices(line_pool, k=rng.randint(1, 25)) for _ in range(150)
    ]
    texts += [
        passage,
        ["own", *passage],
        *[["c" * 24, *[""] * num_blanks, "e" * 49] for num_blanks in (60, 61, 60)],
    ]
    lines_by_doc = [tuple(line.strip() for line in text) for text in texts]
    expected, seen = set(), set()
    for doc_id, doc_lines in enumerate(lines_by_doc):
        bounds = combinations(range(len(doc_lines) + 1), 2)
        runs = [
            (start, end)
            for start, end in bounds
            if sum(map(len, doc_lines[start:end])) >= 50
        ]
        expected |= {
            (doc_id, line)
            for start, end in runs
            if doc_lines[start:end] in seen
            for line in range(start, end)
        }
        seen |= {doc_lines[start:end] for start, end in runs}

    docs = made_up.create_documents_df(
        scattered, list(enumerate(map("\n".join, texts)))
    )
    blocks = sorted_rows(lines.find_common_blocks(docs, section_lines=section_lines))
    deleted = set()
    for doc_id, start, count, chars, source_id, source_start in blocks:
        block = lines_by_doc[doc_id][start : start + count]
        assert (
            source_id < doc_id
            and block == lines_by_doc[source_id][source_start : source_start + count]
        )
        assert chars == sum(map(len, block)) >= 50
        deleted |= {(doc_id, line) for line in range(start, start + count)}
    assert deleted == expected and len(set(blocks)) == len(blocks)


def test_run_count_is_linear_in_consecutive_blank_lines():
    runs = list(find_shortest_runs("a" * 10**6 + "\n" * 100_001 + "b" * 10**6, 50))
    assert len(runs) == len({digest for *_, digest in runs}) == 200_000
