"""Read and write Zstandard-compressed WARC web archives, with one frame per record.

Archives are streamed and large ones are split across tasks, so there is no size limit. They can be
stored on any file system that both Spark and PyArrow can access.
"""

import base64
import datetime as dt
import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quakelake.llm import text as T
from quakelake.llm.workers import (
    open_file,
    publishing,
    ship_package,
    require_new_folder,
)
from quakelake.llm.zstd_frames import read_frames, write_frames
from quakelake.scratch import (
    materialize_lookup_table,
    materialize,
    materialize_measured,
)

SUFFIX = ".warc.zst"

# Extension headers for the record's page ID and, in a revisit, the original page's ID.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

# Defined by the WARC standard: versions, mandatory headers and the revisit profile.
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
# Approximate size of each record batch returned to Spark.
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 1_000,
    level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder, one archive per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID becomes
    a response record and the others become revisits of it. Pages without an ID are always
    responses, and duplicate rows produce duplicate records. Null HTML becomes an empty payload, a
    null URL becomes `about:blank`, and line breaks in URLs are percent-encoded.

    Returns one row per `archive`, with its record count in `records`.
    """
    spark = pages.sparkSession
    folder_uri = require_new_folder(spark, folder)
    ship_package(spark)
    payload = T.text_or_empty("html").cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    pages = pages.join(
        materialize_lookup_table(duplicates.drop("pages")), "digest", "left"
    )
    records = pages.select(_encode_record(captured_at).alias("record"))
    write_partition = partial(_write_archive, folder_uri=folder_uri, level=level)
    manifest = materialize(
        records.mapInArrow(write_partition, "archive string, records long")
    )
    manifest.write.parquet(f"{folder}/_manifest")
    return manifest


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    most_record_bytes: int = 1 << 30,
    split_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives at or under `path` in splits of `split_bytes`, one row per record.

    The columns are `archive`, `offset`, `record_type`, `url`, `headers` (lowercase names),
    `http_head`, `payload`, `payload_bytes`, `payload_digest` (hex SHA-1) and `error`. A revisit
    record has a null payload and reports the size and digest of the original payload.

    Validates the frame checksum, WARC version, mandatory headers, content length and payload
    digest. If `strict`, an invalid record raises an error. Otherwise it produces a row with only
    `archive`, `offset` and `error` set, and reading continues with the next record.
    """
    ship_package(spark)
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    files = reader.load(path, "binaryFile")
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = (
        files.where(F.col("length") > 0)
        .select(F.col("_metadata.file_path").alias("uri"), "length")
        .withColumn("start", F.explode(split_starts))
        .select(
            "uri",
            "start",
            F.least(F.col("start") + split_bytes, "length").alias("stop"),
        )
    )
    splits, metrics = materialize_measured(
        splits, bytes=F.sum(F.col("stop") - F.col("start"))
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, (metrics["bytes"] or 0) // split_bytes
    )
    read_partition = partial(_read_ranges, strict=strict, most_bytes=most_record_bytes)
    partitioned_splits = splits.repartitionByRange(num_tasks, "uri", "start")
    return partitioned_splits.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _encode_record(captured_at: dt.datetime) -> Column:
    """Return a binary column that serializes each page as a WARC record."""

    def build_record_id(page_id: Column) -> Column:
        id_hash = F.md5(
            F.concat_ws(" ", page_id, "digest", F.lit(captured_at.isoformat()))
        )
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.*)"
        return F.regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))

    page_id = F.col("page_id")
    original_id = F.col("original")
    is_revisit = page_id < original_id
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        F.length("payload"),
    ).cast("binary")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.coalesce("url", F.lit("about:blank"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", build_record_id(page_id)),
        field("WARC-Date", f"{captured_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"),
        field(
            "WARC-Target-URI",
            F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A"),
        ),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Profile", F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE)),
        field("WARC-Refers-To", F.when(is_revisit, build_record_id(original_id))),
        field(PAGE_ID, page_id),
        field(REFERS_TO_PAGE_ID, F.when(is_revisit, original_id)),
        field("Content-Type", "application/http; msgtype=response"),
        field("Content-Length", F.length(http_head) + F.length(body)),
    )
    return F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), http_head, body, F.lit(_BLANK_LINE)
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder_uri: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    first_record = next(records, None)
    if first_record is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    with publishing(folder_uri, filename) as file:
        record_count = write_frames(file, chain([first_record], records), level)
    yield pa.record_batch({"archive": [filename], "records": [record_count]})


def _read_ranges(
    batches: Iterator[pa.RecordBatch], strict: bool, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        uri = split["uri"]
        with io.BufferedReader(open_file(uri), 1 << 20) as file:
            for frame in read_frames(file, most_bytes, split["start"], split["stop"]):
                try:
                    row = (
                        {"error": frame.error}
                        if frame.error
                        else _parse_record(frame.content)
                    )
                except ValueError as error:
                    row = {"error": str(error)}
                if strict and "error" in row:
                    raise ValueError(f"{uri} at byte {frame.offset}: {row['error']}")
                rows.append({"archive": uri, "offset": frame.offset, **row})
                buffered_bytes += len(uri) + len(frame.content or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    """Parse a WARC record into column values. Raises ValueError if the record is invalid."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, _, header_lines = header.partition(b"\r\n")
    if version not in _VERSIONS:
        raise ValueError("no WARC version line")
    headers = _fields(header_lines.decode())
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise ValueError(f"no field {', '.join(missing)}")
    block = rest[: -len(_BLANK_LINE)]
    length = headers["content-length"]
    if not (
        _CONTENT_LENGTH_PATTERN.fullmatch(length)
        and int(length) == len(block)
        and rest.endswith(_BLANK_LINE)
    ):
        raise ValueError(f"the block does not end after its length of {length}")

    http_head, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_head, _, payload = block.partition(_BLANK_LINE)
        http_head = raw_head.decode("latin-1")
    declared_digest = _sha1_hex(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == "revisit":
        length_match = re.search(
            rf"(?im)^content-length: *({_CONTENT_LENGTH_PATTERN.pattern})\s*$",
            http_head or "",
        )
        payload = None
        size = length_match and int(length_match[1])
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if declared_digest not in (None, digest) and "warc-truncated" not in headers:
            raise ValueError("the payload does not have its digest")
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _fields(header_text: str) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining repeated fields with commas."""
    fields = {}
    for line in _HEADER_FOLD_PATTERN.sub(" ", header_text).split("\r\n"):
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise ValueError(f"not a header field: {line[:80]!r}")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _sha1_hex(prefixed_digest: str) -> str | None:
    """Normalize a hex or Base32 `sha1:...` digest to hex. Returns None for other algorithms."""
    algorithm, _, digest = prefixed_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )
