"""URL allowlists and blocklists, matched by an equi-join on short hash prefixes.

Each URL is expanded into lookup expressions: every host suffix combined with every path prefix.
Rules have the same form, so a URL is only compared with candidate rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm import text as T
from quakelake.scratch import MAX_BROADCAST_ROWS, materialize_lookup_table

ALLOW, BLOCK = "allow", "block"

# Captures the host and path after the first `://`.
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_url_rules(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Parse rules such as `block example.org/private/` into `verdict`, `host` and `path`."""
    line = F.explode(F.lit(list(lines)).cast("array<string>")).alias("line")
    fields = [
        F.regexp_extract("line", r"^(\S+)\s+([^/]*)(.*)", group).alias(name)
        for group, name in enumerate(("verdict", "host", "path"), 1)
    ]
    return spark.range(1, numPartitions=1).select(line).select(*fields)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_rules: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each page's `page_id`, URL `host` and `path`, matching `rule` and `verdict`.

    A rule matches its host and all subdomains (ASCII case-insensitive) if its path is a prefix of
    the URL's path. The longest rule takes precedence; ties go to block rules, then to the longer
    host. If no rule matches, the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Duplicate rows
    and null ids are evaluated like any other. Rules without a host are ignored, a null rule path is
    treated as empty, and a verdict other than allow or block raises an error.
    """
    rule_index = materialize_lookup_table(_index(rules, prefix_bytes), broadcast_rules)
    # Only label counts and path lengths used by a rule can match. The longest rule bounds both sets.
    rule_sizes = rule_index.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    url = T.text_or_empty("url")
    parsed = pages.select(
        F.struct(
            "page_id",
            T.lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias(
                "host"
            ),
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        ).alias("page")
    )
    expressions = _lookup_expressions(
        F.col("page.host"), F.col("page.path"), *map(sorted, rule_sizes)
    )
    probes = parsed.select("page", F.explode(expressions).alias("rule"))
    probes = probes.withColumn(
        "prefix", F.substring(_digest(F.col("rule")), 1, prefix_bytes)
    )

    # Compare full digests in the aggregate; otherwise Spark would add them to the join key.
    digest_matches = _digest(F.col("rule")) == F.col("digest")
    precedence = F.struct(F.length("rule"), "blocks", "labels", "rule")
    best_matches = (
        probes.join(rule_index, "prefix")
        .groupBy("page")
        .agg(F.max(F.when(digest_matches, precedence)).alias("winner"))
    )
    is_blocked = F.col("winner.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    pages_with_rules = parsed.join(best_matches, "page", "left")
    return pages_with_rules.select("page.*", "winner.rule", verdict.alias("verdict"))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Build an index with one fixed-size row per distinct rule. Block overrides allow."""
    host = T.lower_ascii(F.col("host"))
    path = T.text_or_empty("path")
    verdict = F.col("verdict")
    verdict_error = F.raise_error(F.format_string("Not a verdict: %s", verdict))
    is_block_rule = F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        verdict_error
    )
    return (
        rules.filter(host != "")
        .groupBy(
            _digest(F.concat(host, path)).alias("digest"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max(is_block_rule).alias("blocks"))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )


def _lookup_expressions(
    host: Column, path: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Combine host suffixes of the given label counts with path prefixes of the given lengths."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        sizes = F.lit(sizes).cast("array<int>")
        return T.let(
            max_size, lambda bound: F.filter(sizes, lambda size: size <= bound)
        )

    def append_path_prefixes(suffix: Column) -> Column:
        valid_lengths = filter_sizes(path_lengths, F.length(path))
        return F.transform(
            valid_lengths, lambda length: F.concat(suffix, F.left(path, length))
        )

    suffixes = F.transform(
        filter_sizes(label_counts, F.size(F.split(host, r"\."))),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    return F.flatten(F.transform(suffixes, append_path_prefixes))
