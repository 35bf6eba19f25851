"""Utilities for Python workers: package distribution, Arrow batching and shared storage I/O."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

import chattermap
from chattermap.sources import folders

BATCH_BYTES = 2**22
MAX_VOCABULARY_BYTES = 2**26
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_FILE_BUFFER_BYTES = 2**20

Item = TypeVar("Item")
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if it is not configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    package_dir = Path(chattermap.__file__).parent
    # If the package is not a directory, it was submitted as an archive the executors already have.
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = folders.qualify_path(
        spark, folders.scratch_folder(spark, "library") + ".zip"
    )
    folders.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)


def broadcast_vocabulary(spark: SparkSession, path: Path | str) -> Broadcast[bytes]:
    """Prepare the workers and broadcast a tokenizer file, which need only exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build an Arrow batch from one or more row tuples."""
    return pa.record_batch(list(zip(*rows)), schema=schema)


def chunk_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[Iterator[Item]]:
    """Lazily split items into chunks, ending each once its weight reaches or exceeds ``limit``."""
    item_iter = iter(items)

    def iter_chunk(first_item: Item) -> Iterator[Item]:
        yield first_item
        total_weight = weight_fn(first_item)
        while total_weight < limit and (item := next(item_iter, None)) is not None:
            yield item
            total_weight += weight_fn(item)

    return map(iter_chunk, item_iter)


def output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder for use with ``new_file``.

    The folder must be empty so that no existing files are overwritten.
    """
    folder = folders.qualify_path(spark, folder)
    if folders.matching_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    return folder


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``location`` on success.

    Retried or speculative task attempts therefore leave a single complete copy.
    """
    file_system, path = _resolve_filesystem(location)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, None, _FILE_BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_stream(location: str) -> pa.NativeFile:
    """Open a file on shared storage for sequential reads, without decompressing it."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_stream(path, None, _FILE_BUFFER_BYTES)


def read_range(location: str, offset: int, size: int) -> bytes:
    """Read ``size`` bytes starting at ``offset`` from a file on shared storage."""
    file_system, path = _resolve_filesystem(location)
    with file_system.open_input_file(path) as file:
        return file.read_at(size, offset)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path.

    Hadoop paths are unescaped and use ``s3a``, whereas Arrow expects percent-encoding and ``s3``.
    """
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))
