"""Helpers for running numpy code on executors over Arrow batches of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall import files
from tallyhall.llm.arrays import slice_by_size
from tallyhall.scratch import get_scratch_root

# The columns of one output batch, in schema order. Each can be any type that Arrow can convert.
Columns = Iterable[np.ndarray | pa.Array | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library's source to the executors once per SparkContext, so it need not be installed there."""
    package = Path(files.__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        path = f"{files.create_temp_folder(spark, get_scratch_root(spark))}/{package.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must be deterministic, as tasks may be retried."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply `func` to chunks of rows holding roughly `chunk_bytes` bytes in the `text` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that arrays derived from their texts stay small."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, chunk_bytes
        ):
            yield batch[rows]
            _release_unused_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches. Group sizes must be bounded."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def _release_unused_memory() -> None:
    """Release freed pages retained by Arrow, which numpy cannot reuse and a worker would carry into later stages."""
    pa.default_memory_pool().release_unused()
