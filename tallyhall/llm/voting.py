"""A nearest-neighbour classifier over TF-IDF vectors, with calibrated, distance-weighted votes.

Toxicity depends on only a few words, so neighbours over the full vocabulary share a text's topic rather
than its label. Vectors therefore have one dimension per selected feature (a term that predicts the label),
plus one for the total word count, which distinguishes an isolated match from a high density of matches.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from tallyhall.llm.arrays import sizes_to_offsets
from tallyhall.llm.neighbours import BlockMaxIndex

ALL_WORDS_TERM = 0

_FOLDS = 3
_MIN_EVIDENCE = 3.0
_MIN_MARGINAL_GAIN = 1.0
_COVERED_WEIGHT_DECAY = 0.7
_MIN_DISTANCE = 0.02

# A text's (term id, count) pairs, sorted by term id.
TermCounts = tuple[tuple[int, int], ...]


class Example(NamedTuple):
    doc_id: int
    label: int
    counts: TermCounts


class Neighbour(NamedTuple):
    """A group of labelled examples with identical vectors: their minimum id, count and fraction with label 1."""

    doc_id: int
    cosine: float
    examples: int
    positive_share: float


def select_features(examples: Sequence[Example]) -> frozenset[int]:
    """Greedily select terms that predict label 1, by descending log-likelihood ratio, subject to a minimum marginal gain.

    A positive example is down-weighted for each selected term it contains, which suppresses spurious
    correlations in large samples. A term must also stay significant without the examples it shares with
    any single selected term, which excludes ordinary words from texts with many labelled near-duplicates.
    """
    doc_freq = Counter()
    positives_by_term = defaultdict(list)
    for i, example in enumerate(examples):
        for term, _ in example.counts:
            doc_freq[term] += 1
            if example.label:
                positives_by_term[term].append(i)
    prior = (sum(example.label for example in examples) + 0.5) / (len(examples) + 1)

    def log_likelihood_ratio(term: int, num_excluded: int = 0) -> float:
        num_positive = len(positives_by_term[term]) - num_excluded
        total = doc_freq[term] - num_excluded
        outcomes = (
            [(num_positive, prior), (total - num_positive, 1 - prior)]
            if num_positive > prior * total
            else []
        )
        return sum(
            observed * math.log(observed / total / expected)
            for observed, expected in outcomes
            if observed
        )

    features = {ALL_WORDS_TERM}
    features_by_example = defaultdict(list)
    for term in sorted(
        positives_by_term.keys() - features,
        key=lambda term: (-log_likelihood_ratio(term), term),
    ):
        positives = positives_by_term[term]
        top_cooccurring = Counter(
            feature for i in positives for feature in features_by_example[i]
        ).most_common(1)
        cooccurring_term, overlap = top_cooccurring[0] if top_cooccurring else (None, 0)
        gain = sum(
            _COVERED_WEIGHT_DECAY ** len(features_by_example[i]) for i in positives
        ) - prior * (doc_freq[term] - len(positives))
        if (
            log_likelihood_ratio(term, overlap) >= _MIN_EVIDENCE
            and gain >= _MIN_MARGINAL_GAIN
        ):
            features.add(term)
            for i in positives:
                features_by_example[i].append(term)
        elif (positives, doc_freq[term]) == (
            positives_by_term.get(cooccurring_term),
            doc_freq[cooccurring_term],
        ):
            features.add(
                term
            )  # Indistinguishable from a selected feature given these labels.
    return frozenset(features)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. A weak prior regularizes small samples towards the identity."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = 0.5 + 0.5 * np.tanh(inputs @ coefs / 2)
        gradient = inputs.T @ (probs - labels) + coefs - identity
        coefs -= np.linalg.solve(
            inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2), gradient
        )
    return max(float(coefs[0]), 0.0), float(coefs[1])


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier over indexed examples. Identical vectors share one entry, avoiding tie-breaking among them."""

    cues: frozenset[int]
    idf: np.ndarray
    voters: int
    entries: list[tuple[int, int, float]]
    index: BlockMaxIndex
    calibration: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(
        cls, examples: Sequence[Example], idf: np.ndarray, num_neighbours: int
    ) -> Self:
        """Fit the classifier, calibrating on examples held out from both feature selection and indexing."""
        margins, labels = [], []
        for fold in range(_FOLDS):
            model = cls._of(
                [example for i, example in enumerate(examples) if i % _FOLDS != fold],
                idf,
                num_neighbours,
            )
            held_out = [
                model.cues_of(example.counts) for example in examples[fold::_FOLDS]
            ]
            margin_by_counts = {
                counts: model._vote(counts)[0] for counts in set(held_out)
            }
            margins += [margin_by_counts[counts] for counts in held_out]
            labels += [example.label for example in examples[fold::_FOLDS]]
        return replace(
            cls._of(examples, idf, num_neighbours),
            calibration=fit_sigmoid(np.array(margins), np.array(labels)),
        )

    @classmethod
    def _of(
        cls, examples: Sequence[Example], idf: np.ndarray, num_neighbours: int
    ) -> Self:
        features = select_features(examples)
        examples_by_vector = defaultdict(list)
        for example in examples:
            examples_by_vector[_filter_term_counts(example.counts, features)].append(
                example
            )
        vectors = sorted(
            examples_by_vector,
            key=lambda counts: (len(counts), [term for term, _ in counts], counts),
        )
        entries = [
            (
                min(group).doc_id,
                len(group),
                sum(example.label for example in group) / len(group),
            )
            for group in map(examples_by_vector.get, vectors)
        ]
        terms, weights = map(
            np.concatenate,
            zip(*[_to_unit_tfidf_vector(counts, idf) for counts in [(), *vectors]]),
        )
        index = BlockMaxIndex(
            terms, weights, sizes_to_offsets([*map(len, vectors)]), len(idf)
        )
        return cls(features, idf, num_neighbours, entries, index)

    def cues_of(self, counts: TermCounts) -> TermCounts:
        """Filter term counts to the selected features. Texts with equal filtered counts get the same score."""
        return _filter_term_counts(counts, self.cues)

    def score(self, counts: TermCounts) -> tuple[float, list[Neighbour]]:
        """Return the probability of label 1 and the neighbours that voted, nearest first."""
        margin, neighbours = self._vote(self.cues_of(counts))
        slope, intercept = self.calibration
        return (
            0.5 + 0.5 * math.tanh((slope * margin + intercept) / 2)
            if self.entries
            else 0.0
        ), neighbours

    def _vote(self, counts: TermCounts) -> tuple[float, list[Neighbour]]:
        """Return the vote log-odds and the neighbours. Votes are weighted by inverse squared cosine distance."""
        votes = [1.0, 1.0]
        neighbours = []
        remaining = self.voters
        entry_indices, cosines = self.index.nearest(
            *_to_unit_tfidf_vector(counts, self.idf), self.voters
        )
        for entry_index, cosine in zip(entry_indices.tolist(), cosines.tolist()):
            doc_id, num_examples, positive_share = self.entries[entry_index]
            weight = min(num_examples, remaining) / (1 - cosine + _MIN_DISTANCE) ** 2
            votes = [
                votes[0] + weight * (1 - positive_share),
                votes[1] + weight * positive_share,
            ]
            neighbours.append(Neighbour(doc_id, cosine, num_examples, positive_share))
            if (remaining := remaining - num_examples) <= 0:
                break
        return math.log(votes[1] / votes[0]), neighbours


def _filter_term_counts(counts: TermCounts, features: frozenset[int]) -> TermCounts:
    feature_counts = tuple(entry for entry in counts if entry[0] in features)
    return feature_counts if len(feature_counts) > 1 else ((ALL_WORDS_TERM, 1),)


def _to_unit_tfidf_vector(
    counts: TermCounts, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    terms, frequencies = np.array(counts, np.int64).reshape(-1, 2).T
    weights = (1 + np.log(frequencies)) * idf[terms]
    return terms, weights / math.sqrt(weights @ weights)
