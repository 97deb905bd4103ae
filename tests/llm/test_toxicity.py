"""Test the block-max index against a matrix product, and toxicity scores on held-out labels. All texts are synthetic."""

import random

import numpy as np
import pytest

from tallyhall.llm.arrays import sizes_to_offsets
from tallyhall.llm.neighbours import BlockMaxIndex
from tallyhall.llm.toxicity import score_toxicity
from tallyhall.llm.voting import ALL_WORDS_TERM, Example, select_features, fit_sigmoid
from tests.llm import made_up
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int, text string"
TOXIC_WORDS = ("grobnitz", "zwerble", "quaffling", "yorpish", "jibbert")


def test_nearest_neighbours_are_exact_and_break_ties_by_lowest_index():
    rng = np.random.default_rng(13)
    vectors = rng.integers(1, 4, (1500, 30)) * (rng.random((1500, 30)) < 0.08).astype(
        float
    )
    vectors = vectors[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = BlockMaxIndex(
        np.nonzero(vectors)[1],
        vectors[vectors > 0],
        sizes_to_offsets((vectors > 0).sum(axis=1)),
        31,
    )
    for query, k in zip(vectors[:150], [1, 10, 2000] * 50):
        cosines = (vectors @ query).round(12)
        expected_indices = np.argsort(-cosines, kind="stable")[
            : min(k, np.count_nonzero(cosines))
        ]
        actual_indices, actual_cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (
            actual_indices.tolist() == expected_indices.tolist()
            and actual_cosines == pytest.approx(cosines[expected_indices])
        )
    assert len(index.nearest(np.array([30]), np.ones(1), 5)[0]) == 0


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(14)
    margins = rng.normal(0, 5, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 0.4 * margins))
    assert fit_sigmoid(margins, labels) == pytest.approx((0.4, -1), abs=0.06)


def test_feature_selection_drops_most_neutral_terms_from_near_duplicates():
    neutral_terms = range(10, 110)
    toxic_terms = [1, 2, 3]
    terms_by_doc = (
        [[*toxic_terms, *neutral_terms]] * 20 + [toxic_terms] * 40 + [[]] * 500
    )
    examples = [
        Example(doc_id, int(bool(terms)), tuple((term, 1) for term in terms))
        for doc_id, terms in enumerate(terms_by_doc)
    ]
    features = select_features(examples)
    assert {ALL_WORDS_TERM, *toxic_terms} <= features and len(features) <= 6


def test_classifies_held_out_documents_and_returns_supporting_neighbours(scattered):
    rng = random.Random(15)
    is_toxic = [rng.random() < 0.15 for _ in range(900)]

    def generate_text(toxic, suffix=""):
        words = made_up.random_words(rng, rng.randint(20, 200)) + [
            word + suffix for word in rng.choices(TOXIC_WORDS, k=3 * toxic)
        ]
        return " ".join(rng.sample(words, len(words)))

    inflected_text = generate_text(True, "ES!")
    toxic_tail_text = f"{made_up.random_text(rng, 50_000)} {generate_text(True)}"
    rows = [
        *enumerate(map(generate_text, is_toxic)),
        (900, inflected_text),
        (901, toxic_tail_text),
        *made_up.edge_case_rows(),
    ]
    labels = [(doc_id, int(toxic), "") for doc_id, toxic in enumerate(is_toxic[:600])]
    labels += [
        *labels[:50],
        (is_toxic.index(True), 0, ""),
        (700, None, ""),
        (701, 7, ""),
        (None, 1, ""),
        (5000, 1, ""),
    ]
    docs_df = made_up.create_documents_df(scattered, rows)
    scored = score_toxicity(
        docs_df, create_df(scattered, labels, LABELS_SCHEMA), max_examples=500
    ).collect()

    toxic_ids = {900, 901, *(doc_id for doc_id, toxic in enumerate(is_toxic) if toxic)}
    assert sorted(row.doc_id for row in scored) == list(made_up.documents(rows))
    assert {row.doc_id for row in scored if row.score >= 0.5} == toxic_ids
    assert (
        np.mean([(row.score - (row.doc_id in toxic_ids)) ** 2 for row in scored])
        < 0.005
    )
    for row in scored:
        assert all(neighbour.doc_id < 600 for neighbour in row.neighbours)
        assert is_toxic[row.neighbours[0].doc_id] == (row.doc_id in toxic_ids)


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(1, 0, "")], False), ([(1, 1, ""), (2, 1, "")], True)],
)
def test_handles_empty_or_single_class_labels(spark, labels, is_toxic):
    scored_df = score_toxicity(
        made_up.create_documents_df(spark, [(1, "a b"), (2, "b c"), (3, None)]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [is_toxic] * 3
