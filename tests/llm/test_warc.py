"""Tests for WARC I/O using round trips and hand-built archives. All corruption is synthetic."""

import base64
import datetime as dt
import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quakelake.llm import queries
from quakelake.llm.warc import read_archives, write_archives
from quakelake.llm.zstd_frames import read_frames, write_frames
from tests.compare import assert_matches_sql
from tests.llm.corpus import LONG_TEXT, count_row_occurrences, pages

CAPTURE_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.UTC)


def record(
    block: bytes = b"hello", version: str = "WARC/1.0", **overrides: str | None
) -> bytes:
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:example:1>",
        "WARC_Date": "2024-07-01T00:00:00Z",
        "WARC_Payload_Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content_Length": len(block),
    }
    lines = [
        f"{k.replace('_', '-')}: {v}"
        for k, v in (headers | overrides).items()
        if v is not None
    ]
    return "\r\n".join([version, *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_skippable_frame(content: bytes, kind: int = 0xD) -> bytes:
    return struct.pack("<II", 0x184D2A50 + kind, len(content)) + content


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, "http://a.example/", large_html),
        (5, "b\r\nWARC-Type: x", large_html),
        (None, "", large_html),
    ]
    rows += [
        (2, None, small_html),
        (3, "c", small_html),
        (6, "d", None),
        (7, "e", ""),
        (8, "f", LONG_TEXT),
    ]
    rows += [(9, "g", warc_like_html), (9, "g", warc_like_html)]
    output_dir = str(tmp_path / "the archives")
    summary_df = write_archives(pages(spark, rows), output_dir, CAPTURE_TIME)
    assert sum(row.records for row in summary_df.collect()) == len(rows)

    records = read_archives(spark, output_dir).collect()
    actual = [
        (row.headers.get("page-id"), row.record_type, row.payload) for row in records
    ]
    assert Counter(actual) == Counter(
        [("1", "revisit", None)]
        + [
            (page_id and str(page_id), "response", (html or "").encode())
            for page_id, _, html in rows[1:]
        ]
    )
    records_by_id = {row.headers.get("page-id"): row for row in records}
    revisit = records_by_id["1"]
    original = records_by_id["5"]
    assert revisit.headers["warc-refers-to"] == original.headers["warc-record-id"]
    assert (revisit.payload_bytes, revisit.payload_digest) == (
        1_000,
        original.payload_digest,
    )
    assert (original.url, records_by_id["2"].url) == (
        "b%0D%0AWARC-Type: x",
        "about:blank",
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), output_dir, CAPTURE_TIME)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(pages(spark), f"{tmp_path}/none", CAPTURE_TIME).isEmpty()
    assert read_archives(spark, f"{tmp_path}/none").isEmpty()


def test_decompression_requires_leading_dictionary_frame():
    contents = [record(b"page %d" % n) for n in range(40)]
    buffer = io.BytesIO()
    write_frames(buffer, contents, level=3)
    magic, length = struct.unpack_from("<II", buffer.getvalue())
    compressed_dict = buffer.getvalue()[8 : 8 + length]
    frames = buffer.getvalue()[8 + length :]
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(compressed_dict))
    decompressor = zstandard.ZstdDecompressor(dictionary)
    assert magic == 0x184D2A5D and decompressor.decompress(frames) == contents[0]
    assert [frame.content for frame in read_frames(buffer, 100_000)] == contents
    assert all(frame.error for frame in read_frames(io.BytesIO(frames), 1_000))


@pytest.mark.parametrize("dictionary", ["none", "plain", "compressed"])
def test_reads_frames_with_absent_plain_or_compressed_dictionary(dictionary):
    contents = [record(b"page %d" % n) for n in range(100)]
    trained_dict = (
        None if dictionary == "none" else zstandard.train_dictionary(2_000, contents)
    )
    dict_bytes = trained_dict.as_bytes() if trained_dict else b""
    dict_frame = make_skippable_frame(
        zstandard.compress(dict_bytes) if dictionary == "compressed" else dict_bytes
    )
    frames = map(zstandard.ZstdCompressor(dict_data=trained_dict).compress, contents)
    buffer = io.BytesIO(
        dict_frame * bool(trained_dict)
        + make_skippable_frame(b"a note", kind=0).join(frames)
    )
    assert [frame.content for frame in read_frames(buffer, 10_000)] == contents


def test_reports_corrupt_records_and_reads_adjacent_valid_records(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(record(Note="folded\r\n  line"))
    frames_by_error = {
        "version": compress(record(version="WARC/9")),
        "no field warc-date": compress(record(WARC_Date=None)),
        "length of 4": compress(record(Content_Length="4")),
        "length of 5": compress(record() * 2),
        "digest": compress(record(WARC_Payload_Digest="sha1:" + "0" * 40)),
        "not a header field": compress(record(Note="\r\nno colon")),
        "expands": compress(record(b"x" * 9_000)),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "Unknown frame": b"garbage",
        "ends within": valid_frame[:-5],
    }
    (tmp_path / "damaged.warc.zst").write_bytes(
        b"".join(
            valid_frame + corrupt_frame for corrupt_frame in frames_by_error.values()
        )
    )
    records_df = read_archives(
        spark, str(tmp_path), strict=False, most_record_bytes=5_000
    )
    rows = records_df.orderBy("offset").collect()
    assert {(row.payload, row.headers["note"]) for row in rows[::2]} == {
        (b"hello", "folded line")
    }
    assert all(
        message in row.error
        for message, row in zip(frames_by_error, rows[1::2], strict=True)
    )
    with pytest.raises(PythonException, match="no WARC version line"):
        read_archives(spark, str(tmp_path)).collect()


def make_nested_archive() -> tuple[bytes, list[bytes]]:
    """Return an archive and its records, some of which embed zstd frames stored verbatim."""
    rng, buffer = random.Random(0), io.BytesIO()
    contents = [record(rng.randbytes(rng.randrange(4_000))) for _ in range(400)]
    for index, count in ((50, 150), (200, 5), (399, 20)):
        contents[index] = record(b"".join(map(zstandard.compress, contents[:count])))
    contents[300] = record(bytes(500_000))
    write_frames(buffer, contents, level=3)
    return buffer.getvalue(), contents


@pytest.mark.parametrize("damaged_at", [None, 100, 700_000])
@pytest.mark.parametrize("step", [30_011, 400_000])
def test_contiguous_range_reads_match_full_read(step, damaged_at):
    data, contents = make_nested_archive()
    if damaged_at:
        data = data[:damaged_at] + bytes(5_000) + data[damaged_at + 5_000 :]
    buffer = io.BytesIO(data)
    all_frames = list(read_frames(buffer, 1 << 20))
    splits = [
        read_frames(buffer, 1 << 20, offset, offset + step)
        for offset in range(0, len(data), step)
    ]
    assert [frame for frames in splits for frame in frames] == all_frames
    assert ([frame.content for frame in all_frames] == contents) == (damaged_at is None)


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    data, contents = make_nested_archive()
    (tmp_path / "large.warc.zst").write_bytes(data)
    (tmp_path / "empty.warc.zst").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=100_000)
    rows_per_task = count_row_occurrences(
        records_df.withColumn("task", F.spark_partition_id()), "task"
    )
    assert (
        rows_per_task.total() == len(contents)
        and max(rows_per_task.values()) < len(contents) / 3
    )
    columns = ("offset", "payload_digest")
    assert count_row_occurrences(records_df, *columns) == count_row_occurrences(
        read_archives(spark, str(tmp_path)), *columns
    )


def test_archived_pages_query_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    duplicates_df = sample_df.withColumn("page_id", -1 - sample_df.page_id)
    sample_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = queries.archived_pages(spark, str(tmp_path))
    assert count_row_occurrences(archived_df, "record_type")["revisit",] > 0
    assert_matches_sql(archived_df, queries.ARCHIVED_PAGES_SQL, str(tmp_path))
