"""Read and write Zstandard frames that share a dictionary stored in a leading skippable frame."""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the 16 skippable frame types and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_FRAME_MAGIC_BYTES = struct.pack("<I", FRAME_MAGIC)
_SKIPPABLE_HEADER = struct.Struct("<II")

# Dictionary size, and how much data from the start of a file is used to train it.
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
# Frames are decompressed in chunks of this size to bound the output of a single call.
_CHUNK_BYTES = 4 << 10

# Defined by the Zstandard format: maximum frame header size, block header size, checksum size,
# and the run-length encoded block type, which stores a single byte.
_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RLE_BLOCK = 1


@dataclass(frozen=True)
class Frame:
    """The result of decompressing the frame at `offset`: either its `content` or an `error`."""

    offset: int
    content: bytes | None = None
    error: str | None = None


def write_frames(file: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write a dictionary trained on the first records, then one frame per record.

    Returns the number of records written.
    """
    records = iter(records)
    samples = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    if dictionary := _train_dictionary(samples, level):
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        file.write(
            _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed
        )

    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    count = 0
    for count, record in enumerate(chain(samples, records), 1):
        file.write(compressor.compress(record))
    return count


def read_frames(
    file: BinaryIO, most_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Frame]:
    """Decompress a seekable file frame by frame, reporting corrupt frames and resuming after them.

    The dictionary may be absent, uncompressed or compressed. Other skippable frames are ignored. A
    frame that decompresses to more than `most_bytes` is treated as corrupt.

    `start` and `stop` can be arbitrary offsets. Both are aligned to the next frame boundary in the
    same way, so adjacent ranges yield each frame exactly once.
    """
    file_size = file.seek(0, 2)
    offset = _find_next_frame_boundary(file, start, file_size)
    stop = (
        file_size if stop is None else _find_next_frame_boundary(file, stop, file_size)
    )
    try:
        decompressor = _create_decompressor(file, most_bytes)
    except zstandard.ZstdError as error:
        decompressor = zstandard.ZstdDecompressor()
        if offset == 0:
            yield Frame(offset, error=str(error))
            offset = _find_next_frame(file, _SKIPPABLE_HEADER.size + 1, file_size)
    while offset < stop:
        magic, length = _read_skippable_header(file, offset)
        try:
            if magic in SKIPPABLE_MAGICS:
                content, end = None, offset + _SKIPPABLE_HEADER.size + length
            else:
                content, end = _decompress_frame(file, offset, decompressor, most_bytes)
            if end > stop:
                raise zstandard.ZstdError(f"the frame does not end by byte {stop}")
            if content is not None:
                yield Frame(offset, content)
            offset = end
        except zstandard.ZstdError as error:
            yield Frame(offset, error=str(error))
            offset = _find_next_frame(file, offset + 1, file_size)


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few samples."""
    truncated = [sample[:_DICTIONARY_BYTES] for sample in samples]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, truncated, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return None


def _read_skippable_header(file: BinaryIO, offset: int) -> tuple[int, int]:
    """Read the magic number and length at `offset`. The length only applies to skippable frames."""
    file.seek(offset)
    header_size = _SKIPPABLE_HEADER.size
    return _SKIPPABLE_HEADER.unpack(file.read(header_size).ljust(header_size, b"\xff"))


def _create_decompressor(file: BinaryIO, most_bytes: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the dictionary at the start of the file, if there is one."""
    magic, length = _read_skippable_header(file, 0)
    if magic != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    if length > most_bytes:
        raise zstandard.ZstdError(f"the dictionary has more than {most_bytes} bytes")
    dictionary = file.read(length)
    if dictionary.startswith(_FRAME_MAGIC_BYTES):
        decompressor = zstandard.ZstdDecompressor()
        dictionary, _ = _decompress_frame(
            file, _SKIPPABLE_HEADER.size, decompressor, most_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress_frame(
    file: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    most_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and end offset."""
    file.seek(offset)
    stream = decompressor.decompressobj()
    parts = []
    decompressed_bytes = 0
    while not stream.eof:
        chunk = file.read(_CHUNK_BYTES)
        if not chunk:
            raise zstandard.ZstdError("the file ends within a frame")
        parts.append(stream.decompress(chunk))
        decompressed_bytes += len(parts[-1])
        if decompressed_bytes > most_bytes:
            raise zstandard.ZstdError(
                f"the frame expands to more than {most_bytes} bytes"
            )
    return b"".join(parts), file.tell() - len(stream.unused_data)


def _find_next_frame(file: BinaryIO, start: int, file_size: int) -> int:
    """Return the offset of the first frame magic number from `start`, or `file_size` if none."""
    for offset in range(start, file_size, _CHUNK_BYTES):
        file.seek(offset)
        index = file.read(_CHUNK_BYTES + len(_FRAME_MAGIC_BYTES) - 1).find(
            _FRAME_MAGIC_BYTES
        )
        if index >= 0:
            return offset + index
    return file_size


def _find_next_frame_boundary(file: BinaryIO, start: int, file_size: int) -> int:
    """Return the first frame boundary at or after `start`, or `file_size` if there is none.

    Content such as a nested archive can look like a sequence of frames, but the next outer block
    header interrupts it. A boundary must therefore start a contiguous sequence of frames that
    either exceeds the maximum block size or reaches the end of the file.
    """
    if start == 0:
        return 0
    while (start := _find_next_frame(file, start, file_size)) < file_size:
        offset = start
        while (
            end := _find_frame_end(file, offset, file_size)
        ) is not None and end <= file_size:
            if end == file_size or offset - start > zstandard.BLOCKSIZE_MAX:
                return start
            offset = end
        start += 1
    return file_size


def _find_frame_end(file: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the end of the frame at `offset` using only its headers, or None if it is invalid."""
    magic, length = _read_skippable_header(file, offset)
    if magic in SKIPPABLE_MAGICS:
        return offset + _SKIPPABLE_HEADER.size + length
    file.seek(offset)
    frame_header = file.read(_FRAME_HEADER_BYTES)
    try:
        has_checksum = zstandard.get_frame_parameters(frame_header).has_checksum
    except zstandard.ZstdError:
        return None
    offset += zstandard.frame_header_size(frame_header)
    while offset < file_size:
        file.seek(offset)
        block_header = int.from_bytes(file.read(_BLOCK_HEADER_BYTES), "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        length = block_header >> 3
        offset += _BLOCK_HEADER_BYTES + (1 if block_type == _RLE_BLOCK else length)
        if is_last:
            return offset + _CHECKSUM_BYTES * has_checksum
    return None
