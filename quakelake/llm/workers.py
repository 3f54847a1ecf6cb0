"""Utilities for Python workers: package distribution, Arrow buffer access and file I/O."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quakelake.scratch import new_scratch_path
from quakelake.sources.files import exists, to_qualified_uri, write_text_file

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application."""
    zip_name = f"{_PACKAGE_DIR.name}.zip"
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(f"/{zip_name}") for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark, 'code')}/{zip_name}"
    write_text_file(spark, path, buffer.getvalue())
    sc.addPyFile(to_qualified_uri(spark, path))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batch_by_size(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about `size` bytes of `column` each."""
    _, offsets = get_bytes_and_offsets(batch[column])
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def require_new_folder(spark: SparkSession, folder: str) -> str:
    """Return an output folder's URI. Raises if it exists, so that runs never mix their output."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    return to_qualified_uri(spark, folder)


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success.

    Readers never see partial output from a failed task, and a retried task overwrites its own
    file.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
