"""An on-disk tokenized corpus that supports random access, counting and search without a separate index.

`<path>/shards` holds one zstd-compressed file per shard, containing the wavelet matrix of a range of
documents along with their ids and lengths. Shards are stored as Parquet so that Spark's commit protocol
excludes output from failed tasks. `<path>/manifest` is written last and records each shard's start position.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, forall, lit

from tallyhall.llm import corpus, tokens
from tallyhall.llm.arrays import to_binary_array, sizes_to_offsets
from tallyhall.llm.tasks import Columns, map_partitions, iter_text_chunks
from tallyhall.llm.wavelet import WaveletMatrix
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.ordered import running_sum, sort_into_blocks

_SHARD_SCHEMA = "first_doc_id long, n_tokens long, doc_ids array<long>, lengths array<long>, alphabet array<long>, planes binary"


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> Self:
        doc_ids, lengths, alphabet = (
            row[name].values.to_numpy() for name in ("doc_ids", "lengths", "alphabet")
        )
        matrix = WaveletMatrix(
            row["n_tokens"].as_py(),
            alphabet.astype(tokens.TOKEN_DTYPE),
            row["planes"].as_py(),
        )
        return cls(row["start"].as_py(), doc_ids, sizes_to_offsets(lengths), matrix)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _build_shard_row(
    encoded_chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Columns:
    doc_ids, lengths, token_ids = map(np.concatenate, zip(*encoded_chunks))
    matrix = WaveletMatrix.of(token_ids)
    return (
        doc_ids[:1],
        [len(token_ids)],
        [doc_ids],
        [lengths],
        [matrix.alphabet.astype(np.int64)],
        [matrix.planes],
    )


@dataclass(frozen=True)
class TokenStore:
    """A token store at `path`. A `position` is a zero-based token index across all documents in `doc_id` order."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 2**22,
    ) -> Self:
        """Tokenize the documents and write them to a new store. An existing store is never overwritten.

        A shard is flushed at a document boundary once it reaches `shard_tokens` tokens. A null or empty
        text is stored as just `end_id`.
        Texts are never truncated. Rows are deduplicated by `doc_id`, keeping the maximum text value. Rows
        with a null id and extra columns are ignored, and empty input produces an empty store.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            encoded_chunks, buffered_tokens = [], 0
            for chunk in iter_text_chunks(
                batches, min(tokens.CHUNK_BYTES, shard_tokens)
            ):
                token_ids, offsets = tokens.get_encoder(tokenizer_path).encode(
                    chunk["text"], end_id
                )
                encoded_chunks.append(
                    (chunk["doc_id"].to_numpy(), np.diff(offsets), token_ids)
                )
                buffered_tokens += len(token_ids)
                if buffered_tokens >= shard_tokens:
                    yield _build_shard_row(encoded_chunks)
                    encoded_chunks, buffered_tokens = [], 0
            if encoded_chunks:
                yield _build_shard_row(encoded_chunks)

        sorted_texts = (
            corpus.texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        writer = map_partitions(sorted_texts, build_shards, _SHARD_SCHEMA).write.option(
            "maxRecordsPerFile", 1
        )
        writer.option("parquet.enable.dictionary", False).parquet(
            f"{path}/shards", compression="zstd"
        )

        store = cls(docs.sparkSession, path)
        shard_sizes = sort_into_blocks(
            store._shards().select("first_doc_id", "n_tokens"), [], ["first_doc_id"]
        )
        shard_ends = shard_sizes.scan(end=running_sum(col("n_tokens"))).rows
        manifest = shard_ends.select(
            "first_doc_id", (col("end") - col("n_tokens")).alias("start"), "end"
        )
        manifest.write.parquet(f"{path}/manifest")
        return store

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens` and `ids` (little-endian uint32)."""

        def decode_shard(shard: _Shard) -> Columns:
            token_ids = to_binary_array(shard.matrix.tokens(), shard.offsets)
            return (
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                token_ids,
            )

        return self._ask(
            lit(True),
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return `position`, `doc_id` and `token` for the range [start, end), loading only overlapping shards."""

        def read_range(shard: _Shard) -> Columns:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            )
            return (
                shard.start + positions,
                shard.doc_ids[shard.document_at(positions)],
                shard.matrix.access(positions),
            )

        overlapping_shards = self._manifest().filter(
            (col("start") < end) & (col("end") > start)
        )
        first, last = overlapping_shards.agg(
            F.min("first_doc_id"), F.max("first_doc_id")
        ).first()
        return self._ask(
            col("first_doc_id").between(first, last),
            read_range,
            "position long, doc_id long, token long",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each requested `token`. An empty store returns no rows."""
        token_ids = sorted(set(token_ids))

        def count_in_shard(shard: _Shard) -> Columns:
            return token_ids, [shard.matrix.count(token) for token in token_ids]

        shard_counts = self._ask(
            lit(True), count_in_shard, "token long, occurrences long"
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Return the `position`, `doc_id` and in-document `offset` of each match of a non-empty token sequence.

        Candidates are found with a select query on the rarest token, then verified with access queries.
        """
        if not phrase:
            raise ValueError("the phrase needs at least one token")

        def find_in_shard(shard: _Shard) -> Columns:
            rarest_index = int(
                np.argmin([shard.matrix.count(token) for token in phrase])
            )
            positions = shard.matrix.occurrences(phrase[rarest_index]) - rarest_index
            positions = positions[positions >= 0]
            positions = positions[
                positions + len(phrase)
                <= shard.offsets[shard.document_at(positions) + 1]
            ]
            for offset, token in enumerate(phrase):
                positions = positions[shard.matrix.access(positions + offset) == token]
            doc_indices = shard.document_at(positions)
            return (
                shard.start + positions,
                shard.doc_ids[doc_indices],
                positions - shard.offsets[doc_indices],
            )

        has_all_tokens = forall(
            lit(list(phrase)), lambda token: array_contains("alphabet", token)
        )
        return self._ask(
            has_all_tokens, find_in_shard, "position long, doc_id long, offset long"
        )

    def _ask(
        self, shard_filter: Column, query_fn: Callable[[_Shard], Columns], schema: str
    ) -> DataFrame:
        def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                query_fn(_Shard.of(row))
                for batch in batches
                for row in batch.to_struct_array()
            )

        shards = lookup_join(
            self._shards().filter(shard_filter),
            self._manifest().drop("end"),
            ["first_doc_id"],
        )
        return map_partitions(shards, query_partition, schema)

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(
            "first_doc_id long, start long, end long"
        ).parquet(f"{self.path}/manifest")
