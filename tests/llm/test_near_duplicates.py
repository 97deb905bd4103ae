"""Tests for shingle and embedding similarity joins against a brute-force reference. All data is synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhall.llm import embeddings, jaccard, links
from tests.llm import made_up
from tests.support import create_df, sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, id string"


def shingles(text, shingle_size):
    words = text.encode().lower().split()
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def find_similar_pairs(shingle_sets, threshold):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    similarities = (
        (a, b, Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): float(similarity)
        for a, b, similarity in similarities
        if similarity >= threshold
    }


def test_clusters_match_brute_force_with_skew_chains_and_edge_cases(
    scattered, monkeypatch
):
    monkeypatch.setattr(links, "BLOCK_BYTES", 20_000)
    rng = random.Random(5)
    base_text = made_up.random_text(rng, 90)
    footer = made_up.random_text(rng, 40)
    chain = [made_up.random_text(rng, 70)]
    for _ in range(25):
        chain.append(made_up.mutate_text(rng, chain[-1], 1))
    words = [f"w{number}" for number in range(16)]
    threshold_boundary_texts = [
        " ".join(words),
        " ".join(words[:13]),
        " ".join(words[4:]),
    ]
    texts = [
        *[made_up.mutate_text(rng, base_text, rng.randrange(4)) for _ in range(200)],
        *[
            f"{made_up.random_text(rng, rng.randrange(30))} {footer}"
            for _ in range(100)
        ],
        *chain,
        *threshold_boundary_texts,
        base_text.replace("k", "K").replace(" ", "\x0b\n"),
        base_text.replace("é", "É"),
        base_text.replace(" ", "\xa0"),
        "la " * 50,
        "la " * 5,
        "la " * 4,
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *made_up.edge_case_rows()]
    shingle_sets = {
        doc_id: shingles(text, 5) for doc_id, text in made_up.documents(rows).items()
    }
    pairs = find_similar_pairs(shingle_sets, Fraction(3, 4))
    component_ids = made_up.connected_components(shingle_sets, pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    assert 0.75 in pairs.values()
    assert sorted_rows(
        jaccard.near_duplicates(made_up.create_documents_df(scattered, rows))
    ) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


def test_emits_each_pair_once_when_posting_lists_span_multiple_groups(scattered):
    rng = random.Random(6)
    distinct_texts = {
        " ".join(sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 12))))
        for _ in range(250)
    }
    texts = dict(enumerate(sorted(distinct_texts)))
    join_result = jaccard.similarity_join(
        made_up.create_documents_df(scattered, texts.items()),
        words=1,
        threshold=Fraction(1, 2),
    )
    expected = find_similar_pairs(
        {doc_id: shingles(text, 1) for doc_id, text in texts.items()}, Fraction(1, 2)
    )
    assert sorted_rows(join_result.pairs()) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]


def test_compares_template_with_serial_numbers_only_once(spark):
    template = made_up.random_text(random.Random(23), 40)
    rows = [(doc_id, f"{template} no.{doc_id // 2}") for doc_id in range(6000)] + [
        (-1, template)
    ]
    join_result = jaccard.similarity_join(made_up.create_documents_df(spark, rows))
    assert sorted_rows(join_result.pairs()) == [(-1, 0, 36 / 37)]
    assert sorted_rows(
        join_result.classes().groupBy("component_id", "n_links").count()
    ) == [(-1, 6000, 6001)]


def rotate_vectors(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_meets_recall_at_threshold_and_in_dense_cluster(scattered):
    rng = np.random.default_rng(7)
    base_vectors = rng.normal(size=(3000, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    cluster = rotate_vectors(rng, base_vectors[[2999] * 400], 0.976)
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:1000], 0.9501),
            rotate_vectors(rng, base_vectors[1000:1300], 0.9499),
            cluster,
        ]
    )
    expected_pairs = set(
        zip(
            *map(np.ndarray.tolist, np.nonzero(np.triu(vectors @ vectors.T >= 0.95, 1)))
        )
    )
    vectors_df = create_df(
        scattered,
        [(vec_id, vector, "") for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )

    join_result = embeddings.similarity_join(vectors_df)
    actual_pairs = sorted_rows(join_result.pairs().drop("similarity"))
    assert (
        len(actual_pairs) == len(set(actual_pairs))
        and set(actual_pairs) <= expected_pairs
    )
    assert len(actual_pairs) > 0.99 * len(expected_pairs)
    assert sum(left_id < 1000 for left_id, _ in actual_pairs) > 990

    component_ids = made_up.connected_components(range(len(vectors)), actual_pairs)
    degrees = Counter(node for pair in actual_pairs for node in pair)
    components_df = join_result.classes().select("id", "n_links", "component_id")
    assert sorted_rows(components_df) == [
        (vec_id, degrees[vec_id], component_ids[vec_id]) for vec_id in component_ids
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    similar_vectors = [[3.0, 4.0], [3.0, 4.0], [3e300, 4e300], [3e-300, 4.1e-300]]
    dissimilar_vectors = [[-3.0, -4.0], [3.0, 4.0, 0.0]]
    rows = [
        (vec_id, vector, "")
        for vec_id, vector in enumerate(
            similar_vectors + dissimilar_vectors + invalid_vectors
        )
    ]
    result = embeddings.find_near_duplicates(
        create_df(
            spark,
            [*rows, rows[1], (0, None, ""), (None, [3.0, 4.0], "")],
            VECTORS_SCHEMA,
        )
    )
    assert sorted_rows(result) == [
        (
            (vec_id, 3, 0, vec_id == 0)
            if vec_id < len(similar_vectors)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, _, _ in rows
    ]


@pytest.mark.parametrize("settings", [{"words": 0}, {"threshold": Fraction(0)}])
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        jaccard.near_duplicates(made_up.create_documents_df(spark, []), **settings)
