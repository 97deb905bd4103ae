"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "start",
    "row",
    "rank",
    "cuts",
    "lines",
    "length",
    "score",
    "toxic",
    "_key_hash",
    "a.b`c",
)

_SYLLABLES = ("ka", "mi", "to", "ré", "su", "na", "lo", "vei", "ßo", "dur", "pa", "xi")


def random_words(rng, num_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng, num_words):
    return " ".join(random_words(rng, num_words))


def mutate_text(rng, text, num_edits):
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for pos in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"new{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


def edge_case_rows(first_id=10**6):
    """Return rows covering nulls, empty, blank and very long texts, duplicate rows, duplicate ids and boundary ids."""
    rng = random.Random(first_id)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "🙂 \x00 é",
        random_text(rng, 30_000),
        "z" * 70_000,
    ]
    duplicate_row = (first_id - 1, random_text(rng, 40))
    boundary_id_rows = [
        (-(2**63), random_text(rng, 30)),
        (2**63 - 1, random_text(rng, 30)),
    ]
    duplicate_id_rows = [
        (first_id - 2, "a lesser text"),
        (first_id - 2, "the greater text"),
        (first_id - 2, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *boundary_id_rows,
        (None, "no id"),
        (None, None),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return create_df(spark, rows, DOCS_SCHEMA).select(
        "*", *[lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS]
    )


def documents(rows):
    """Return the maximum text per non-null id, sorted by id, matching the operators' deduplication."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def connected_components(ids, edges):
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
