"""Read and write token ids as compressed binary files, ordered by document id.

A folder contains one `.tok` file per document id range and a Parquet `manifest` of their blocks,
which is written last. Each block contains whole documents and can be decoded independently. The
block layout is as follows, with little-endian integers:

    magic bytes "TOK1", then 32 bits each: document count, null-id count (those documents come
    first), token count, alphabet size, payload bytes, and CRC-32 of the tokens as 32-bit integers
    document ids (64 bits each), then per-document token counts (32 bits each)
    the payload, compressed by `range_coder`
    the CRC-32 of all the above
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.algorithms.groups import repartition_by_keys
from quakelake.algorithms.ordering import integer_chunks, with_running_total
from quakelake.llm import range_coder
from quakelake.llm.text import text_or_empty
from quakelake.llm.tokenizing import TextEncoder, text_encoder
from quakelake.llm.workers import (
    lengths_to_offsets,
    open_file,
    publishing,
    ship_package,
    split_batch_by_size,
    require_new_folder,
)
from quakelake.scratch import materialize
from quakelake.sources.files import to_qualified_uri

BLOCK_TOKENS = 2_000_000

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4s6I")
_CHECKSUM = struct.Struct("<I")
# Texts are tokenized in slices of about this many bytes.
_SLICE_BYTES = 2 << 20
# Low bits of a block id that hold its index within the file. The high bits hold the partition id.
_POSITION_BITS = 24


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder.

    `tokenizer_path` points to a `tokenizers` JSON file, which is broadcast to the executors.

    A null or empty text produces only `end_id`. Duplicate rows are kept and written consecutively.
    Different texts with the same id are ordered by hash, and null ids sort first. Documents are
    never split: a block ends with the document that brings it to at least `block_tokens` tokens.
    """
    spark = docs.sparkSession
    folder_uri = require_new_folder(spark, folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    ship_package(spark)
    write_partition = partial(
        _write_file,
        folder_uri=folder_uri,
        definition=spark.sparkContext.broadcast(definition),
        end_id=end_id,
        block_tokens=block_tokens,
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    blocks = texts.orderBy("doc_id", F.xxhash64("text")).mapInArrow(
        write_partition,
        "block long, file string, offset long, n_bytes long, n_tokens long",
    )
    chunk_levels = [integer_chunks(_POSITION_BITS), integer_chunks(12)]
    manifest = with_running_total(
        materialize(blocks), [], "block", "n_tokens", chunk_levels
    )
    manifest.withColumnRenamed("before", "start").drop("total").write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `block`'s `file`, `offset`, `n_bytes`, `n_tokens` and token offset `start`."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start` and token `ids`.

    `ids` is an array, or a binary of little-endian 32-bit integers if `packed` is set. Raises an
    error if a block fails either of its checksums.
    """
    ship_package(spark)
    read_partition = partial(
        _read_blocks, folder_uri=to_qualified_uri(spark, folder), packed=packed
    )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return repartition_by_keys(read_manifest(spark, folder), "block").mapInArrow(
        read_partition, schema
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    definition: Broadcast,
    end_id: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}.tok"
    manifest_entries = []
    encoded = _tokenize(
        chain([first_batch], batches), text_encoder(definition.value), end_id
    )
    with publishing(folder_uri, file_name) as file:
        for block_index, documents in enumerate(
            _split_into_blocks(encoded, block_tokens)
        ):
            offset = file.tell()
            file.write(_pack_block(documents))
            manifest_entries.append(
                {
                    "block": partition_id << _POSITION_BITS | block_index,
                    "file": file_name,
                    "offset": offset,
                    "n_bytes": file.tell() - offset,
                    "n_tokens": len(documents["ids"].flatten()),
                }
            )
    yield pa.RecordBatch.from_pylist(manifest_entries)


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in split_batch_by_size(batch, "text", _SLICE_BYTES):
            ids, token_offsets = encoder.encode(texts["text"])
            offsets = (token_offsets + np.arange(len(token_offsets))).astype(np.int32)
            terminated_ids = pa.ListArray.from_arrays(
                offsets, np.insert(ids, token_offsets[1:], end_id)
            )
            yield pa.record_batch({"doc_id": texts["doc_id"], "ids": terminated_ids})


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], block_tokens
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths())
            num_docs = min(
                int(np.searchsorted(end_offsets, remaining_tokens)) + 1, len(batch)
            )
            buffer.append(batch.slice(0, num_docs))
            batch = batch.slice(num_docs)
            remaining_tokens = remaining_tokens - end_offsets[num_docs - 1]
            if remaining_tokens <= 0:
                yield _drain_batches(buffer)
                remaining_tokens = block_tokens
    if buffer:
        yield _drain_batches(buffer)


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Drain the buffer into one batch and release memory that Arrow's pool would otherwise keep."""
    block = pa.concat_batches(buffer)
    buffer.clear()
    pa.default_memory_pool().release_unused()
    return block


def _pack_block(documents: pa.RecordBatch) -> bytes:
    doc_ids = documents["doc_id"]
    ids = documents["ids"].flatten().to_numpy()
    alphabet_size = int(ids.max()) + 1
    payload = range_coder.encode(ids, alphabet_size)
    counts = (len(doc_ids), doc_ids.null_count, len(ids), alphabet_size, len(payload))
    block = b"".join(
        [
            _HEADER.pack(_MAGIC, *counts, zlib.crc32(ids.astype("<i4", copy=False))),
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            documents["ids"].value_lengths().to_numpy().astype("<u4").tobytes(),
            payload,
        ]
    )
    return block + _CHECKSUM.pack(zlib.crc32(block))


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder_uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder_uri}/{entry['file']}") as file:
            block = file.read_at(entry["n_bytes"], entry["offset"])
        doc_ids, token_offsets, ids = _unpack_block(
            block, f"{entry['file']} at byte {entry['offset']}"
        )
        offsets = token_offsets.astype(np.int32)
        if packed:
            buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]
            values = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
        else:
            values = pa.ListArray.from_arrays(offsets, ids)
        starts = entry["start"] + token_offsets[:-1]
        yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": values})


def _unpack_block(
    block: bytes, location: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate and decode a block into document ids, token offsets and token ids."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise ValueError(f"The block in {location} is damaged")
    (
        _,
        num_docs,
        num_null_ids,
        num_tokens,
        alphabet_size,
        payload_bytes,
        ids_checksum,
    ) = _HEADER.unpack_from(body)
    doc_ids = np.frombuffer(body, "<i8", num_docs, _HEADER.size).copy()
    lengths = np.frombuffer(body, "<u4", num_docs, _HEADER.size + doc_ids.nbytes)
    ids = range_coder.decode(body[-payload_bytes:], num_tokens, alphabet_size).astype(
        "<i4", copy=False
    )
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError(
            f"The block in {location} does not decode to the ids that were written"
        )
    return (
        pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids),
        lengths_to_offsets(lengths),
        ids,
    )
