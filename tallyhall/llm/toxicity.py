"""Score documents for toxicity using their nearest labelled examples. See `voting` for the classifier.

A text's terms are its words and their six-character stems, so that a feature learnt from one inflection
generalizes to the others. Training uses a bounded sample; document frequencies cover the whole corpus.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, sqrt

from tallyhall.llm import corpus
from tallyhall.llm.arrays import (
    distinct,
    to_list_array,
    parent_row_indices,
    get_list_buffers,
)
from tallyhall.llm.tasks import Columns, map_partitions, map_texts
from tallyhall.llm.voting import ALL_WORDS_TERM, TermCounts, Example, KnnClassifier
from tallyhall.llm.words import lookup_word_indices, split_alphanumeric_words
from tallyhall.operators.joins import lookup_join
from tallyhall.scratch import spool, workspace

MAX_EXAMPLES = 40_000
MAX_TERMS = 10_000
NUM_NEIGHBOURS = 15

_STEM_LENGTH = 6
_CHUNK_BYTES = 4 * 2**20


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return each `doc_id` with its toxicity probability (`score`) and the labelled `neighbours` that voted.

    `labels` provides `doc_id` and `toxic` (0 or 1) for a subset of the documents. Up to `max_examples` are
    sampled, and the `max_terms` terms most associated with toxicity in the sample become candidate features.
    Null labels are ignored, and conflicting labels resolve to toxic. Null and empty texts score the same as
    any text with no selected features. If there are no valid labels, every score is 0.
    Texts are never truncated. Rows are deduplicated by `doc_id`, keeping the maximum text value. Rows with
    a null id and extra columns are ignored, and empty input produces an empty result.
    """
    texts = corpus.texts(docs)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).filter(col("toxic").isin(0, 1))
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    with workspace(docs.sparkSession) as materialize:
        sampled_labels = materialize(
            corpus.bounded_sample(materialize(valid_labels), "doc_id", max_examples)
        )
        terms = _select_terms_by_z_score(
            lookup_join(texts, sampled_labels, ["doc_id"]), sampled_labels, max_terms
        )
        term_counts = spool(_count_terms(texts, terms))
        examples = [
            Example(*example)
            for batch in lookup_join(term_counts, sampled_labels, ["doc_id"])
            .toArrow()
            .sort_by("doc_id")
            .to_batches()
            for example in zip(
                batch["doc_id"].to_pylist(),
                batch["toxic"].to_pylist(),
                _extract_term_counts(batch),
            )
        ]
    model = KnnClassifier.fit(
        examples, _compute_idf(term_counts, len(terms) + 1), num_neighbours
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        score = lru_cache(maxsize=4096)(broadcast_model.value.score)
        extract_features = broadcast_model.value.cues_of
        for batch in batches:
            yield batch["doc_id"], *map(
                list,
                zip(
                    *[
                        score(extract_features(counts))
                        for counts in _extract_term_counts(batch)
                    ]
                ),
            )

    neighbour_schema = (
        "struct<doc_id: long, cosine: double, examples: long, toxic_share: double>"
    )
    return map_partitions(
        term_counts,
        score_partition,
        f"doc_id long, score double, neighbours array<{neighbour_schema}>",
    )


def _extract_stems(vocabulary: pa.Array) -> pa.Array:
    """Truncate each word to its stem, appending "-" to distinguish stems from whole words."""
    return pc.utf8_replace_slice(vocabulary, _STEM_LENGTH, 2**31, "-")


def _select_terms_by_z_score(
    labelled_texts: DataFrame, sampled_labels: DataFrame, max_terms: int
) -> pa.Array:
    """Return the terms most strongly associated with the toxic label, ranked by z-score."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        vocabulary, codes, offsets = split_alphanumeric_words(chunk["text"])
        stems = _extract_stems(vocabulary).dictionary_encode()
        word_rows = parent_row_indices(np.diff(offsets))
        terms = pa.concat_arrays([vocabulary, stems.dictionary])
        stem_codes = len(vocabulary) + stems.indices.to_numpy()[codes]
        row_indices, term_ids = np.divmod(
            distinct((word_rows * len(terms) + np.stack([codes, stem_codes])).ravel()),
            len(terms),
        )
        toxic_counts = np.bincount(
            term_ids[chunk["toxic"].to_numpy()[row_indices] == 1], minlength=len(terms)
        )
        return terms, toxic_counts, np.bincount(term_ids, minlength=len(terms))

    (prior,) = sampled_labels.agg(
        (count_if(col("toxic") == 1) + 0.5) / (count("*") + 1)
    ).first()
    toxic_count = col("toxic")
    doc_freq = col("holders")
    partial_counts = map_texts(
        labelled_texts,
        count_doc_frequencies,
        "term string, toxic long, holders long",
        _CHUNK_BYTES,
    )
    return (
        partial_counts.groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(doc_freq).alias("holders"))
        .filter(
            (toxic_count >= 2)
            & (toxic_count * (1 - prior) >= 4 * prior * (doc_freq - toxic_count))
        )
        .orderBy(desc((toxic_count - prior * doc_freq) / sqrt(doc_freq)), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _count_terms(texts: DataFrame, terms: pa.Array) -> DataFrame:
    """Return each document's `terms` (1-based ids) and their `counts`. Term 0 is the total word count, at least 1."""

    def count_chunk_terms(chunk: pa.RecordBatch) -> Columns:
        vocabulary, codes, offsets = split_alphanumeric_words(chunk["text"])
        doc_term_keys = [np.arange(len(chunk)) * (len(terms) + 1) + ALL_WORDS_TERM]
        for word_forms in (vocabulary, _extract_stems(vocabulary)):
            word_term_ids = (lookup_word_indices(word_forms, terms) + 1)[codes]
            positions = np.flatnonzero(word_term_ids)
            doc_term_keys.append(
                (np.searchsorted(offsets, positions, "right") - 1) * (len(terms) + 1)
                + word_term_ids[positions]
            )
        unique_keys, counts = np.unique(
            np.concatenate(doc_term_keys), return_counts=True
        )
        term_ids = unique_keys % (len(terms) + 1)
        counts[term_ids == ALL_WORDS_TERM] = np.maximum(np.diff(offsets), 1)
        doc_offsets = np.append(
            np.flatnonzero(term_ids == ALL_WORDS_TERM), len(term_ids)
        )
        return (
            chunk["doc_id"],
            to_list_array(term_ids, doc_offsets),
            to_list_array(counts, doc_offsets),
        )

    return map_texts(
        texts,
        count_chunk_terms,
        "doc_id long, terms array<long>, counts array<long>",
        _CHUNK_BYTES,
    )


def _compute_idf(term_counts: DataFrame, num_terms: int) -> np.ndarray:
    terms, doc_counts = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
        .columns
    )
    doc_freq = np.bincount(terms.to_numpy(), doc_counts.to_numpy(), num_terms)
    return 1 + np.log((1 + doc_freq[ALL_WORDS_TERM]) / (1 + doc_freq))


def _extract_term_counts(batch: pa.RecordBatch) -> list[TermCounts]:
    terms, offsets = get_list_buffers(batch["terms"])
    entries = list(zip(terms.tolist(), get_list_buffers(batch["counts"])[0].tolist()))
    return [tuple(entries[start:end]) for start, end in pairwise(offsets.tolist())]
