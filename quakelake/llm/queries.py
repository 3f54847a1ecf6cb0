"""Queries that run each corpus operator on a full input table with the production settings.

When an operator produces text, spans or files, the query summarises them as counts and digests.
The `*_SQL` constants are DuckDB reference queries that the tests compare the results against.
"""

import datetime as dt
import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm import tables, warc
from quakelake.llm import text as T
from quakelake.llm.decontamination import find_contamination
from quakelake.llm.mixing import Mix, assign_round_robin_weights, document_sizes
from quakelake.llm.quality_model import QualityClassifier
from quakelake.llm.quality_rules import BASE_RULES, REPEAT_WIDTH, Cascade
from quakelake.llm.repeats import remove_duplicate_substrings
from quakelake.llm.secret_scan import (
    RANDOM_TOKEN_PATTERN,
    RandomnessModel,
    SecretScanner,
    generate_training_samples,
)
from quakelake.llm.simhash import find_near_duplicates
from quakelake.llm.token_files import read_tokens, write_tokens
from quakelake.llm.url_filter import apply_url_rules, parse_url_rules
from quakelake.scratch import new_scratch_path

# Data mix settings: round-robin source weights, size relative to the corpus, and the epoch limit.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

# Tokenizer file name and end-of-document token id.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# URL filter rules: a verdict followed by a host and a path prefix.
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic rather than human labels."""
    docs = tables.documents(spark, data_dir)
    return QualityClassifier.fit(docs).score(docs)


def build_production_mix(doc_sizes: DataFrame) -> Mix:
    """Plan the production data mix from the given document sizes."""
    return Mix.plan(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    doc_sizes = document_sizes(tables.documents(spark, data_dir))
    return build_production_mix(doc_sizes).account(doc_sizes)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule and whether it is kept."""
    docs = tables.documents(spark, data_dir)
    cascade = Cascade.fit(docs)
    text = T.text_or_empty()

    def build_report(words: Column, kept: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": T.word_chars(words),
            "n_symbols": T.count_chars(text, T.SYMBOL_PATTERN),
            "n_dup_lines": T.count_duplicates(T.non_blank_lines(text)),
            "n_repeat_words": T.count_repeated_words(words, REPEAT_WIDTH),
        }
        base_failed = ~kept & reduce(
            or_, [rule.rejects(text, words) for rule in BASE_RULES]
        )
        metric_cols = [
            metric.cast("long").alias(name) for name, metric in metrics.items()
        ]
        return F.struct(
            *metric_cols, base_failed.alias("base_failed"), kept.alias("kept")
        )

    def evaluate_rules(words: Column) -> Column:
        is_kept = cascade.first_rejection(text, words).isNull()
        return T.let(is_kept, lambda kept: build_report(words, kept))

    return docs.select(
        "doc_id", F.inline(F.array(T.let(T.split_words(text), evaluate_rules)))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        tables.pages(spark, data_dir), archive_dir, dt.datetime.now(dt.UTC)
    )

    def get_page_id(header: str) -> Column:
        return F.try_element_at("headers", F.lit(header.lower())).cast("long")

    return warc.read_archives(spark, archive_dir).select(
        get_page_id(warc.PAGE_ID).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        get_page_id(warc.REFERS_TO_PAGE_ID).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
           CASE WHEN is_revisit THEN original END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload,
                 max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
                 strlen(payload) >= 1000 AND page_id < original AS is_revisit
          FROM pages)"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = find_near_duplicates(tables.documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to files, then read them back and return an index."""
    return index_written_tokens(tables.documents(spark, data_dir))


def get_tokenizer_path(name: str = TOKENIZER) -> str:
    """Return a tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def index_written_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files (to scratch by default) and return each document's offset, size and CRC."""
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_tokens(docs, output_dir, get_tokenizer_path(), END_ID)
    return read_tokens(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans."""
    docs = tables.documents(spark, data_dir)
    scanner = SecretScanner(RandomnessModel.fit(generate_training_samples(docs)))

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    known_spans = F.filter("spans", lambda span: span.kind != RANDOM_TOKEN_PATTERN.kind)
    return scanner.scan(docs).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in scanner.patterns],
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_TOKEN_PATTERN.kind),
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return per-document counts and a digest of the rest."""
    return remove_duplicate_substrings(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document paired with the benchmark item it contains."""
    return find_contamination(
        tables.documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule applied to each page's URL. Pages that match no rule are allowed."""
    return apply_url_rules(
        tables.pages(spark, data_dir), parse_url_rules(spark, URL_RULES)
    )


URL_VERDICTS_SQL = """
    WITH rules(verdict, host, path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
               ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ), urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN rules r
        ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
