"""Test PII patterns against reference regexes, tagger gradients against finite differences, and both on held-out texts.

All addresses and numbers are synthetic.
"""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import pii, tagger
from tallyhall.llm.pii_rules import (
    KINDS,
    Span,
    is_plausible,
    reformat_value,
    standard_spans,
)
from tallyhall.llm.tagger import Tagger
from tests.llm import made_up


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(digits[::-2]) + sum(doubled[digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_scan_matches_reference_regexes():
    rng = random.Random(16)
    fragments = [
        *"0125..  -@+(aé",
        "0000",
        "18",
        "255.",
        "1.",
        "256",
        "a.b",
        "+1 ",
        "0 0 0 0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    assert list(map(standard_spans, texts)) == list(map(plain_spans, texts))
    assert {span.kind for text in texts for span in standard_spans(text)} == set(KINDS)
    assert standard_spans(
        "7" * 10**6 + " " + "a" * 10**6 + "@ 0.0.0." + "0" * 10**4
    ) == [("ip", 2_000_003, 2_010_009)]


@pytest.fixture
def untrained():
    rng = np.random.default_rng(17)
    weights = [
        rng.normal(0, 0.7, param.shape)
        for param in vars(Tagger.untrained(3, 4, 2, rng)).values()
    ]
    return Tagger(*weights), rng.integers(0, 4, (5, 6)), rng.integers(0, 3, (5, 6))


def test_gradients_match_finite_differences(untrained):
    model, symbols, tags = untrained
    loss, gradient = model.loss_and_gradient(symbols, tags)
    for name, weights in vars(model).items():
        delta = np.random.default_rng(18).normal(0, 1e-7, weights.shape)
        perturbed_loss = Tagger(
            **vars(model) | {name: weights + delta}
        ).loss_and_gradient(symbols, tags)[0]
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-3
        )


def test_viterbi_matches_exhaustive_search(untrained):
    model, symbols, _ = untrained
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    path_scores = model.scores(symbols)[np.arange(5), paths].sum(axis=1)
    path_scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1, keepdims=True
    )
    assert (
        model.best_paths(symbols).T.tolist()
        == paths[path_scores.argmax(axis=0)].tolist()
    )


def reference_viterbi(scores, transitions):
    best_scores, backpointers = scores[0], []
    for score in scores[1:]:
        candidate_scores = best_scores[:, None] + transitions
        best_scores = score + candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    path = [best_scores.argmax()]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("length", [1, 2, 9])
def test_viterbi_backtracking_handles_ties_and_isolated_tags(
    untrained, monkeypatch, length
):
    rng = np.random.default_rng(24)
    scores = rng.integers(0, 4, (length, 3, 500)) + np.array([[1.0], [0], [0]])
    model = Tagger(
        **vars(untrained[0])
        | {"transitions": np.array([[1.0, 0, 1], [1, 1, 0], [0, 0, 1]])}
    )
    monkeypatch.setattr(Tagger, "scores", lambda self, symbols: scores.copy())
    paths = model.best_paths(np.zeros((length, 500), np.uint8))
    assert paths.T.tolist() == [
        reference_viterbi(window, model.transitions)
        for window in scores.transpose(2, 0, 1)
    ]
    assert 0 < paths.any(axis=0).sum() < 500


def test_inference_matches_training_scores_without_storing_all_states():
    rng = np.random.default_rng(25)
    model = Tagger.untrained(5, 8, 5, rng)
    symbols = rng.integers(0, 129, (tagger.WINDOW, 64), np.uint8)
    tracemalloc.start()
    try:
        scores = model.scores(symbols)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(scores, model._read_out(model._read(symbols)))
    assert peak_bytes < 1.5 * scores.nbytes


def generate_pii_value(rng, kind):
    def random_digits(length):
        return "".join(rng.choices("0123456789", k=length))

    card_prefix = random_digits(15)
    return {
        "email": f"{''.join(rng.choices('abcdefghiklmnoprstu', k=rng.randint(4, 9)))}.{random_digits(2)}@mail.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": next(
            card_prefix + check_digit
            for check_digit in "0123456789"
            if passes_luhn(extract_digits(card_prefix + check_digit))
        ),
        "phone": f"+1 ({random_digits(3)}) 555-{random_digits(4)}",
    }[kind]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(19)
    values = [generate_pii_value(rng, kind) for kind in KINDS * 150] + [
        "version 2.0",
        "in 1999",
        "",
    ] * 80
    rows = enumerate(
        f"{made_up.random_text(rng, rng.randrange(20))} {value} {made_up.random_text(rng, 15)}"
        for value in values
    )
    return pii.train_model(
        pii.label_by_patterns(
            made_up.create_documents_df(spark, [*rows, *made_up.edge_case_rows()])
        )
    )


def test_model_detects_held_out_obfuscated_pii_and_ignores_clean_texts(spark, model):
    rng = random.Random(20)
    rows = made_up.edge_case_rows()
    obfuscated_spans = set()
    for doc_id, kind in enumerate(KINDS * 60):
        prefix = made_up.random_text(rng, rng.randrange(120)) + " "
        value = reformat_value(kind, generate_pii_value(rng, kind), rng)
        rows.append(
            (
                doc_id,
                f"{prefix}{value} {made_up.random_text(rng, 9)} {generate_pii_value(rng, kind)} version 3.1",
            )
        )
        assert is_plausible(kind, value)
        if not plain_spans(value):
            obfuscated_spans.add((doc_id, kind, len(prefix), len(prefix + value)))
    detections = sorted(
        pii.find_personal_data(
            made_up.create_documents_df(spark, rows), model
        ).collect()
    )

    texts = made_up.documents(rows)
    assert [row[:2] for row in detections] == [
        (doc_id, plain_spans(text)) for doc_id, text in texts.items()
    ]
    learned_spans = {(row.doc_id, *span) for row in detections for span in row.learned}
    assert len(learned_spans & obfuscated_spans) > 0.9 * len(obfuscated_spans) > 100
    assert {span[:2] for span in learned_spans} <= {
        span[:2] for span in obfuscated_spans
    }


def test_handles_null_empty_and_duplicate_rows_without_pii(spark, model):
    docs_df = made_up.create_documents_df(
        spark, [(1, None), (2, ""), (3, "a@b.c"), (3, "z"), (None, "a@b.c")]
    )
    assert sorted(pii.find_personal_data(docs_df, model).collect()) == [
        (1, [], []),
        (2, [], []),
        (3, [], []),
    ]
    assert pii.find_personal_data(docs_df.limit(0), model).isEmpty()


def test_spans_are_not_split_at_window_boundaries(model):
    value = "+1 (202) 555-0199"
    filler = made_up.random_text(random.Random(21), 200)
    texts = [
        f"{filler[-prefix_length:]} {value} {filler[:40]}"
        for prefix_length in range(1, 2 * tagger.WINDOW)
    ]
    phone_spans = {
        (row, span)
        for row, span in model.spans(pa.array(texts))
        if span.kind == "phone"
    }
    assert phone_spans == {
        (row, Span("phone", row + 2, row + 2 + len(value))) for row in range(len(texts))
    }


def test_redaction_replaces_standard_learned_and_overlapping_spans(spark, model):
    filler = made_up.random_text(random.Random(23), 12)
    cases = {
        1: (
            f"🙂 kami.42@mail.example.com {filler} 10.0.0.1",
            f"🙂 <EMAIL> {filler} <IP>",
            2,
        ),
        2: (
            f"{filler} tomika.17 [at] mail [dot] example [dot] com {filler}",
            f"{filler} <EMAIL> {filler}",
            1,
        ),
        3: ("root@10.0.0.1", "<EMAIL>", 2),
    }
    rows = [
        *((doc_id, text) for doc_id, (text, _, _) in cases.items()),
        *made_up.edge_case_rows(),
    ]
    assert sorted(
        pii.redact(made_up.create_documents_df(spark, rows), model).collect()
    ) == [
        (doc_id, *cases.get(doc_id, (text, text, 0))[1:])
        for doc_id, text in made_up.documents(rows).items()
    ]


def test_model_trained_without_spans_returns_only_pattern_matches(spark):
    empty_model = pii.train_model(
        pii.label_by_patterns(
            made_up.create_documents_df(spark, [(1, "nothing 4 here")])
        )
    )
    detections_df = pii.find_personal_data(
        made_up.create_documents_df(spark, [(1, "🙂 a@b.c")]), empty_model
    )
    assert detections_df.collect() == [(1, [("email", 2, 7)], [])]
