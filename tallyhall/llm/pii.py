"""PII detection and redaction, using regexes for standard formats and a trained tagger for what they miss."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhall.llm import corpus
from tallyhall.llm.arrays import get_binary_buffers
from tallyhall.llm.pii_rules import (
    KINDS,
    Span,
    is_plausible,
    reformat_value,
    standard_spans,
)
from tallyhall.llm.tagger import OUTSIDE_TAG, PADDING, Tagger, encode_symbols
from tallyhall.llm.tasks import Columns, map_texts
from tallyhall.operators.joins import lookup_join
from tallyhall.scratch import spool

MAX_LABELLED_DOCS = 20_000
TRAINING_WINDOWS = 12_000
TRAINING_STEPS = 400

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_TRAINING_WINDOW_SIZE = 72
_WINDOWS_PER_TEXT = 200
_CHUNK_BYTES = 2**20
_PII_CANDIDATE_PATTERN = re.compile(r"[0-9@][^ ]*")


@dataclass(frozen=True)
class SpanModel:
    """A span detector whose tags, starting at 1, map to `kinds`. Predicts no spans if `tagger` is None."""

    kinds: Sequence[str]
    tagger: Tagger | None

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        for row, tag, start, end in self.tagger.spans(texts) if self.tagger else ():
            yield row, Span(self.kinds[tag - 1], start, end)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each `doc_id` with its regex-matched `standard` spans and the model's additional `learned` spans.

    Spans have a `kind`, a `start` and an exclusive `end`, in code points. The model scans every
    character. A predicted span is kept if it overlaps no standard span and passes validation for its
    kind, such as the Luhn check for cards. Null and empty texts have no spans.

    Texts are never truncated. Rows are deduplicated by id, keeping the maximum text. Rows with a null
    id and extra columns are ignored, and empty input returns an empty result.
    """

    def detect_spans(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], *_find_standard_and_learned_spans(chunk["text"], model)

    return map_texts(
        corpus.texts(docs),
        detect_spans,
        f"doc_id long, standard {_SPANS_SCHEMA}, learned {_SPANS_SCHEMA}",
        _CHUNK_BYTES,
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder such as `<EMAIL>`, returning `doc_id`, `text` and `n_spans`.

    Span detection and edge-case handling match `find_personal_data`. Overlapping spans share the
    placeholder of the one that starts first. Detection and redaction run in a single pass to avoid
    shuffling text.
    """

    def redact_chunk(chunk: pa.RecordBatch) -> Columns:
        spans = [
            standard + learned
            for standard, learned in zip(
                *_find_standard_and_learned_spans(chunk["text"], model)
            )
        ]
        return (
            chunk["doc_id"],
            list(map(_redact_spans, chunk["text"].to_pylist(), spans)),
            list(map(len, spans)),
        )

    return map_texts(
        corpus.texts(docs),
        redact_chunk,
        "doc_id long, text string, n_spans long",
        _CHUNK_BYTES,
    )


def label_by_patterns(docs: DataFrame, max_docs: int = MAX_LABELLED_DOCS) -> DataFrame:
    """Generate weakly labelled training rows of `text` and `spans` from a sample of the documents.

    The regexes supply the labels, so no manual annotation is needed. About half of the values are
    reformatted so that the model generalizes beyond the formats the regexes match.
    """

    def label_chunk(chunk: pa.RecordBatch) -> Columns:
        rows = zip(
            chunk["doc_id"].to_pylist(),
            chunk["text"].to_pylist(),
            _find_standard_spans(chunk["text"]),
        )
        return map(
            list,
            zip(
                *[
                    _reformat_spans(text, spans, Random(doc_id))
                    for doc_id, text, spans in rows
                ]
            ),
        )

    texts = corpus.texts(docs)
    sampled_ids = spool(
        corpus.bounded_sample(texts.select("doc_id"), "doc_id", max_docs)
    )
    return map_texts(
        lookup_join(texts, sampled_ids, ["doc_id"], "semi"),
        label_chunk,
        f"text string, spans {_SPANS_SCHEMA}",
        _CHUNK_BYTES,
    )


def train_model(
    labelled: DataFrame,
    kinds: Sequence[str] = KINDS,
    max_windows: int = TRAINING_WINDOWS,
    steps: int = TRAINING_STEPS,
) -> SpanModel:
    """Train a model on at most `max_windows` short windows sampled from rows of `text` and `spans`.

    Each text contributes up to 200 windows: around spans, around digits and `@` signs, and occasionally
    at a random position. Spans not in `kinds` and rows with nulls are ignored. If there are no spans to
    train on, the model predicts none.
    """

    def extract_windows(chunk: pa.RecordBatch) -> Columns:
        return [
            [
                window
                for row in chunk.to_pylist()
                for window in _generate_training_windows(
                    row["text"], row["spans"], kinds
                )
            ]
        ]

    windows = map_texts(
        labelled.select("text", "spans").dropna(),
        extract_windows,
        "window binary",
        _CHUNK_BYTES,
    )
    sampled_windows = (
        corpus.bounded_sample(spool(windows.distinct()), "window", max_windows)
        .toArrow()["window"]
        .combine_chunks()
    )
    symbols, tags = (
        get_binary_buffers(sampled_windows)[0]
        .reshape(-1, 2, _TRAINING_WINDOW_SIZE)
        .transpose(1, 2, 0)
    )
    return SpanModel(
        kinds,
        Tagger.train(symbols, tags, len(kinds) + 1, steps) if tags.any() else None,
    )


def _find_standard_spans(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        standard_spans(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    ]


def _find_standard_and_learned_spans(
    texts: pa.Array, model: SpanModel
) -> tuple[list[list[Span]], list[list[Span]]]:
    standard = _find_standard_spans(texts)
    proposed = [[] for _ in range(len(texts))]
    for row, span in model.spans(texts):
        proposed[row].append(span)
    rows = zip(texts, proposed, standard)
    return standard, [
        _filter_proposed_spans(text.as_py(), spans, regex_spans) if spans else []
        for text, spans, regex_spans in rows
    ]


def _filter_proposed_spans(
    text: str, proposed: list[Span], standard: list[Span]
) -> list[Span]:
    standard_ranges = sorted((span.start, span.end) for span in standard)
    running_max_end = [0, *accumulate((end for _, end in standard_ranges), max)]
    return [
        span
        for span in proposed
        if running_max_end[bisect_left(standard_ranges, (span.end,))] <= span.start
        and is_plausible(span.kind, text[span.start : span.end])
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _reformat_spans(
    text: str, spans: list[Span], rng: Random
) -> tuple[str, list[Span]]:
    parts, shifted_spans, cursor, shift = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            value = (
                reformat_value(kind, text[start:end], rng)
                if rng.random() < 0.5
                else text[start:end]
            )
            parts += [text[cursor:start], value]
            shifted_spans.append(Span(kind, start + shift, start + shift + len(value)))
            cursor = end
            shift = shift + len(value) - (end - start)
    return "".join([*parts, text[cursor:]]), shifted_spans


def _generate_training_windows(
    text: str, spans: list[dict], kinds: Sequence[str]
) -> Iterator[bytes]:
    """Yield training windows, each serialized as its symbols followed by its tags."""
    width = _TRAINING_WINDOW_SIZE
    rng = Random(text[:1000])
    spans = [
        Span(**span)
        for span in spans
        if span and None not in span.values() and span["kind"] in kinds
    ]
    anchors = [(span.start, span.end) for span in spans] * 2 + [
        match.span() for match in _PII_CANDIDATE_PATTERN.finditer(text)
    ]
    if text and rng.random() < 0.1:
        anchors.append((rng.randrange(len(text)),) * 2)
    if not anchors:
        return
    symbols_and_tags = np.full(
        (2, len(text) + 2 * width), [[PADDING], [OUTSIDE_TAG]], np.uint8
    )
    symbols_and_tags[0, width:-width] = encode_symbols(text.encode())
    for kind, start, end in spans:
        symbols_and_tags[1, width:-width][start:end] = kinds.index(kind) + 1
    for start, end in rng.sample(anchors, min(len(anchors), _WINDOWS_PER_TEXT)):
        window_start = min(
            max(rng.randint(*sorted([end, start + width])), 0), len(text) + width
        )
        yield symbols_and_tags[:, window_start : window_start + width].tobytes()
