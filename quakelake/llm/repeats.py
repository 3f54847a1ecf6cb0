"""Exact substring deduplication of a corpus, using a suffix array.

A window is `length` consecutive bytes. A byte is removed if it lies in a window that also occurs
at another position. Sorting one suffix per byte would shuffle many times the corpus size, so the
sort runs on sequences of phrases, which are content-defined chunks (see `anchors`):

1. Filter out spans that are provably unique. The remaining spans are the fragments. Identical
   fragments are duplicates in full, so later stages process only one representative.
2. Split the fragments into phrases. `suffix_array` sorts their suffixes and finds the common
   prefixes of adjacent ones. A window contained in such a common prefix is a duplicate.
3. A duplicate can start or end mid-phrase. Count the few windows left unresolved ("open") at
   these boundaries individually, so that the result is byte-exact.

Phrases are compared by 63-bit hashes, and unresolved windows by 128-bit hashes.
"""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm import text as T
from quakelake.llm.anchors import WORD_BYTES, Anchors
from quakelake.llm.suffix_array import adjacent_prefixes
from quakelake.llm.workers import ship_package, split_batch_by_size
from quakelake.scratch import (
    materialize_lookup_table,
    materialize,
    materialize_measured,
)

# Document key: a hash of the text distinguishes rows with duplicate or null ids.
_DOCUMENT = ("doc_id", "version")
_SPAN = (*_DOCUMENT, "start", "end")
_SPAN_FIELDS = "doc_id long, version long, start long, end long"
# Suffixes are sorted by this many leading phrases, which usually span more than one window.
_DEPTH = 9
# Maximum number of unresolved windows per run. Each window takes one bit of a bitmask.
_RUN = 62
# Approximate maximum number of unresolved windows counted per task.
_TASK_WINDOWS = 200_000
_SLICE_BYTES = 2 << 20
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row.

    Text is processed as UTF-8 bytes, so a span boundary may split a character. Spans are the
    maximal removed ranges, from `start` (inclusive) to `end` (exclusive). Windows never cross
    documents but may overlap within one, and every occurrence of a duplicate is removed.
    Duplicate rows therefore lose all their text, unless it is shorter than a window. Such short
    texts, like null or empty ones, are left unchanged. Ids may be null.
    """
    if not 4 * WORD_BYTES <= length <= 32_768:
        raise ValueError("The length must be from 32 to 32,768 bytes")
    ship_package(docs.sparkSession)
    content = T.text_or_empty().cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(content).alias("version"),
        content.alias("bytes"),
    )
    with _eager_shuffle_cleanup(docs.sparkSession):
        candidates = _find_candidate_spans(texts, length)
        fragments = _extract_distinct_fragments(texts, candidates).mapInArrow(
            partial(_split_into_phrases, length=length),
            f"bytes binary, {_SPAN_FIELDS}, copies long, symbols array<long>, tags array<long>",
        )
        fragments = materialize(
            fragments.withColumn("string", F.monotonically_increasing_id())
        )
        common_prefixes = adjacent_prefixes(
            fragments.select("string", "symbols", "tags"), _DEPTH
        )
        contents = fragments.select("string", *_DOCUMENT, "start", "bytes")
        runs = contents.join(materialize(common_prefixes), "string").mapInArrow(
            partial(_classify_windows, length=length),
            f"{_SPAN_FIELDS}, open binary, anchor int",
        )
        is_unresolved = F.col("open").isNotNull()
        runs, metrics = materialize_measured(
            _with_core_hashes(runs, length).withColumn(
                "run", F.monotonically_increasing_id()
            ),
            open_windows=F.sum(F.when(is_unresolved, _window_count(length))),
        )
        confirmed = (
            runs.filter(~is_unresolved)
            .select(*_SPAN)
            .union(_duplicate_fragment_spans(candidates, fragments))
        )
        resolved = _verify_unresolved_windows(
            runs.filter(is_unresolved), metrics["open_windows"] or 0, length
        )
        spans = materialize(_merge_spans(confirmed.union(resolved)))

    removed = F.coalesce("spans", F.array())
    return _with_spans(texts, spans, "left").select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        removed.alias("spans"),
        T.let(F.col("bytes"), lambda whole: _bytes_outside_spans(whole, removed)).alias(
            "kept"
        ),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a step is materialized, as they are not reused."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _find_candidate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's candidate `spans`, which cover all of its duplicate windows.

    Each window selects one short substring as its probe. A duplicate would select the same bytes
    at another position, so a window whose probe is selected at only one position is unique.
    """
    probes = texts.mapInArrow(
        partial(_hash_probes, length=length), f"{_SPAN_FIELDS}, probe long, places long"
    )
    probe_counts = probes.groupBy("probe").agg(F.sum("places").alias("places"))
    duplicate_probes = materialize(
        probe_counts.filter(F.col("places") > 1).select("probe")
    )
    return materialize(
        _merge_spans(probes.join(duplicate_probes, "probe", "left_semi"))
    )


def _extract_distinct_fragments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate candidate spans by `bytes`, keeping one span and the number of `copies`."""

    def add_span_bytes(whole: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "bytes", _slice_bytes(whole, span.start, span.end)
            ),
        )

    return (
        _with_spans(texts, candidates, "inner")
        .select(*_DOCUMENT, F.inline(T.let(F.col("bytes"), add_span_bytes)))
        .groupBy("bytes")
        .agg(
            *[F.first(name).alias(name) for name in _SPAN], F.count("*").alias("copies")
        )
    )


def _duplicate_fragment_spans(candidates: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the spans of all occurrences of fragments that appear more than once."""
    unique_spans = fragments.filter(F.col("copies") == 1).select(*_SPAN)
    return candidates.select(*_DOCUMENT, F.inline("spans")).exceptAll(unique_spans)


def _with_core_hashes(runs: DataFrame, length: int) -> DataFrame:
    """Remove the core from each run's `open` bytes and add its two hashes, `core` and `check`.

    The core is the longest substring from the run's `anchor` that fits in any window anchored there.
    """
    start = F.col("anchor") + 1
    size = length - _phrase_reach(length) + 1
    core = F.substring("open", start, size)
    hashed = runs.withColumns(
        {"core": F.xxhash64(core), "check": F.xxhash64(F.lit(1), core)}
    )
    return hashed.withColumn("open", F.overlay("open", F.lit(b""), start, size))


def _single_windows(runs: DataFrame, length: int) -> DataFrame:
    """Return the `place` (packed run id and offset) of each window that occurs once in `runs`."""
    offset = F.col("offset")
    non_core_bytes = F.substring("open", offset + 1, _phrase_reach(length) - 1)
    window_key = ["check", F.col("anchor") - offset, non_core_bytes]
    return (
        runs.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), _window_count(length) - 1))
        )
        .groupBy("core", F.xxhash64(*window_key), F.xxhash64(F.lit(1), *window_key))
        .agg(
            F.count("*").alias("count"),
            F.min(F.col("run") * 64 + offset).alias("place"),
        )
        .filter(F.col("count") == 1)
        .select("place")
    )


def _verify_unresolved_windows(
    runs: DataFrame, total_windows: int, length: int
) -> DataFrame:
    """Return each unresolved run's span from its first to its last window duplicated in `runs`.

    Duplicates share a core, so whole runs are partitioned by core and counted locally. Windows
    are shuffled individually only for skewed cores, which would take more than half a task.
    """
    n_windows = _window_count(length)
    window_id = F.col("place")
    shuffle_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(shuffle_partitions, -(-total_windows // _TASK_WINDOWS))
    core_sizes = runs.groupBy("core").agg(F.sum(n_windows).alias("size"))
    hot_keys = materialize_lookup_table(
        core_sizes.filter(F.col("size") > total_windows / n_tasks / 2).select("core")
    )
    partitioned_runs = runs.join(hot_keys, "core", "left_anti").repartition(
        n_tasks, "core"
    )
    skewed_runs = runs.join(hot_keys, "core", "left_semi")
    unique_masks = (
        _single_windows(partitioned_runs, length)
        .union(_single_windows(skewed_runs, length))
        .groupBy(F.shiftright(window_id, 6).alias("run"))
        .agg(F.bit_or(_bit_mask(window_id % 64)).alias("single"))
    )
    duplicate_mask = _bit_mask(n_windows) - 1 - F.coalesce("single", F.lit(0))
    lowest_bit = F.bit_count(duplicate_mask.bitwiseXOR(duplicate_mask - 1)) - 1
    highest_bit = F.length(F.bin(duplicate_mask)) - 1
    return (
        runs.drop("open")
        .join(unique_masks, "run", "left")
        .filter(duplicate_mask > 0)
        .select(
            *_DOCUMENT,
            F.col("start") + lowest_bit,
            F.col("start") + highest_bit + length,
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Return each document's sorted `spans`, merging those that overlap or are adjacent."""

    def merge(reach: Column) -> Column:
        def starts_group(_: Column, i: Column) -> Column:
            return F.coalesce(
                F.get("spans", i).start > F.get(reach, i - 1), F.lit(True)
            )

        starts = F.filter("spans", starts_group)
        ends = F.filter(reach, lambda end, i: starts_group(end, i + 1))
        return F.zip_with(
            starts.start,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    grouped = spans.repartition(*_DOCUMENT).groupBy(*_DOCUMENT).agg(sorted_spans)
    return grouped.withColumn(
        "spans", T.let(T.prefix_scan(F.col("spans.end"), F.greatest), merge)
    )


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    renamed_spans = spans.toDF("found_id", "found_version", "spans")
    same_id = F.col("doc_id").eqNullSafe(F.col("found_id"))
    return texts.join(
        renamed_spans, same_id & (F.col("version") == F.col("found_version")), how
    )


def _bytes_outside_spans(whole: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. `array_join` needs strings; the casts are lossless."""
    segments = F.zip_with(
        F.array_prepend(spans.end, 0),
        F.array_append(spans.start, F.length(whole)),
        lambda start, end: _slice_bytes(whole, start, end).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def _slice_bytes(whole: Column, start: Column, end: Column) -> Column:
    return F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))


def _window_count(length: int) -> Column:
    """Return the number of windows between `start` and `end`."""
    return (F.col("end") - F.col("start") - (length - 1)).cast("int")


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _iter_anchored_batches(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[tuple[pa.RecordBatch, Anchors]]:
    for batch in batches:
        for rows in split_batch_by_size(batch, "bytes", _SLICE_BYTES):
            yield rows, Anchors.of(rows["bytes"], reach)


def _hash_probes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's hash, its windows' span and its consecutive occurrence count, `places`."""
    probe_bytes = length // 3 // WORD_BYTES * WORD_BYTES
    for rows, anchors in _iter_anchored_batches(batches, length - probe_bytes + 1):
        end = np.minimum(anchors.last + length, anchors.text_end)
        valid_idx = np.flatnonzero(anchors.first + length <= end)
        row_idx, positions = anchors.row[valid_idx], anchors.at[valid_idx]
        probe_hashes = anchors.digests(positions, positions + probe_bytes)
        run_starts = np.flatnonzero(
            np.diff([row_idx, probe_hashes], prepend=-1).any(axis=0)
        )
        run_lengths = np.diff(run_starts, append=len(valid_idx))
        yield pa.record_batch(
            {
                **{name: rows[name].take(row_idx[run_starts]) for name in _DOCUMENT},
                "start": (anchors.first - anchors.text_start)[valid_idx[run_starts]],
                "end": (end - anchors.text_start)[
                    valid_idx[run_starts + run_lengths - 1]
                ],
                "probe": probe_hashes[run_starts],
                "places": run_lengths,
            }
        )


def _phrase_reach(length: int) -> int:
    return (length - WORD_BYTES) // 3


def _phrase_ends(anchors: Anchors) -> np.ndarray:
    """Return each phrase's end offset: the next anchor or the end of the fragment."""
    return np.minimum(np.append(anchors.at, anchors.bounds[-1])[1:], anchors.text_end)


def _split_into_phrases(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Add each phrase's hash and tag, a hash of the bytes from its first window to its anchor."""
    for rows, anchors in _iter_anchored_batches(batches, _phrase_reach(length)):
        offsets = np.searchsorted(anchors.row, np.arange(len(rows) + 1)).astype(
            np.int32
        )
        symbols = anchors.digests(anchors.at, _phrase_ends(anchors))
        tags = anchors.digests(anchors.first, anchors.at)
        rows = rows.append_column("symbols", pa.ListArray.from_arrays(offsets, symbols))
        yield rows.append_column("tags", pa.ListArray.from_arrays(offsets, tags))


def _classify_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of confirmed duplicate windows, and of unresolved ones with bytes and anchor.

    Each window maps to the suffix at its anchor. It is confirmed if an adjacent suffix has the
    same tag and shares phrases up to the window's end. Any duplicate would share at least the
    phrases up to the last anchor the window selects, as would every suffix sorted in between.
    A window is therefore unresolved if an adjacent suffix shares that much without confirming it.
    Both ends of any gap between two duplicates are then unresolved, so counting the unresolved
    windows finds them.
    """
    reach = _phrase_reach(length)
    selection_bytes = reach + WORD_BYTES - 1
    for rows, anchors in _iter_anchored_batches(batches, reach):
        index = np.arange(len(anchors.at))
        ends = _phrase_ends(anchors)
        last_window = np.minimum(anchors.last, anchors.text_end - length)
        confirmed, unresolved = [], []
        for side in ("before", "after"):
            n_shared = rows[f"shared_{side}"].flatten().to_numpy()
            same_tag = rows[f"alike_{side}"].flatten().to_numpy(
                zero_copy_only=False
            ) & (n_shared > 0)
            # An upper bound on the shared phrase count can index past the last phrase, so clip.
            last_confirmed = np.where(
                same_tag, ends.take(index + n_shared - 1, mode="clip") - length, -1
            )
            last_selection = anchors.last.take(index + n_shared, mode="clip")
            last_possible = np.where(
                n_shared < _DEPTH,
                last_selection + selection_bytes - length,
                last_window,
            )
            confirmed.append([anchors.first, np.minimum(last_window, last_confirmed)])
            first_unresolved = np.maximum(anchors.first, last_confirmed + 1)
            unresolved.append(
                [first_unresolved, np.minimum(last_window, last_possible)]
            )

        # Identical runs are confirmed. Keep one unresolved so its other duplicates can match it.
        distinct_runs, duplicates = {}, []
        for first, last, anchor in _split_into_runs(
            _merge_ranges(np.hstack(unresolved)), anchors, min(_RUN, length)
        ):
            content = anchors.data[first : last + length].tobytes()
            if content in distinct_runs:
                start, end, *_ = distinct_runs[content]
                duplicates += [(start, end - length), (first, last)]
            else:
                distinct_runs[content] = (first, last + length, content, anchor - first)
        confirmed.append(np.array(duplicates, np.int64).reshape(-1, 2).T)
        spans = [
            (first, last + length, None, None)
            for first, last in _merge_ranges(np.hstack(confirmed))
        ]
        spans += distinct_runs.values()
        if spans:
            starts, stops, contents, anchor_offsets = zip(*spans)
            row_idx = np.searchsorted(anchors.bounds, starts, side="right") - 1
            shift = rows["start"].to_numpy()[row_idx] - anchors.bounds[row_idx]
            yield pa.record_batch(
                {
                    **{name: rows[name].take(row_idx) for name in _DOCUMENT},
                    "start": shift + starts,
                    "end": shift + stops,
                    "open": pa.array(contents, pa.binary()),
                    "anchor": pa.array(anchor_offsets, pa.int32()),
                }
            )


def _split_into_runs(
    ranges: Iterator[tuple[int, int]], anchors: Anchors, most: int
) -> Iterator[tuple[int, int, int]]:
    """Split ranges into (first, last, anchor) runs of up to `most` windows that share an anchor."""
    anchor_positions = anchors.at.tolist()
    last_windows = anchors.last.tolist()
    for first, range_last in ranges:
        while first <= range_last:
            anchor_idx = bisect_left(last_windows, first)
            last = min(first + most - 1, last_windows[anchor_idx], range_last)
            yield first, last, anchor_positions[anchor_idx]
            first = last + 1


def _merge_ranges(ranges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Merge inclusive ranges, given as a row of starts and a row of ends, dropping empty ones."""
    firsts, lasts = np.sort(ranges[:, ranges[0] <= ranges[1]], axis=1)
    is_gap = firsts[1:] > lasts[:-1] + 1
    starts = np.append(firsts[:1], firsts[1:][is_gap])
    stops = np.append(lasts[:-1][is_gap], lasts[-1:])
    return zip(starts.tolist(), stops.tolist())
