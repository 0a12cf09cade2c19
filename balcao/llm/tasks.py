"""Utilities for running NumPy and Arrow code in Spark tasks with bounded memory usage."""

import ctypes
import io
import re
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from balcao.files import Location
from balcao.session import new_scratch_path, set_unless_configured

T = TypeVar("T")

BATCH_BYTES = 2**21

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "balcao-sources.zip"
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")

_distribution_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors and limit the size of Arrow batches sent to Python workers."""
    set_unless_configured(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    with _distribution_lock:
        if _PACKAGE_DIR.is_dir() and not any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            _distribute_sources(spark)


def _distribute_sources(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    archive_location = Location(
        spark, f"{new_scratch_path(spark, 'sources')}/{_ARCHIVE_NAME}"
    )
    archive_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_location.path)


def with_computed_columns(
    df: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterable[dict]],
    input_col: Column,
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. ``func`` yields a dict of arrays per batch of ``input_col``.

    Only ``input_col`` is sent to Python, so the other columns may have any type and can still be pruned.
    """
    prepare_workers(df.sparkSession)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns).to_struct_array()
        release_memory()

    return with_struct_fields(df, compute_columns(input_col))


def map_batches(
    func: Callable[[pa.RecordBatch], T], batches: Iterator[pa.RecordBatch]
) -> Iterator[T]:
    """Apply ``func`` to each batch in a task, then release unused worker memory."""
    yield from map(func, batches)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, since the allocators would otherwise retain it while the worker is idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def cache_per_task(factory: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``factory``. Each task gets its own cached value, which is discarded when the task ends."""
    cache = []

    def get_or_create() -> T:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get_or_create


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def to_valid_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings and malformed sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_word_blocks(text: bytes, block_bytes: int = 2**18) -> Iterator[list[bytes]]:
    """Split ``text`` on ASCII whitespace, yielding words in blocks to avoid materializing one large list."""
    start = 0
    while start < len(text):
        end = _WHITESPACE_PATTERN.search(text, start + block_bytes).start()
        yield text[start:end].split()
        start = end
