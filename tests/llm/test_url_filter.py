"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from quakelake.llm import queries
from quakelake.llm.url_filter import apply_url_rules, parse_url_rules
from tests.compare import assert_matches_sql
from tests.llm.corpus import count_row_occurrences, pages

CASES = {
    "http://M.Example.ORG/en/12?/es/": (
        "m.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/21#/es/": ("example.org", "/en/21", "org/", "allow"),
    "https://counterexample.org/es/": ("counterexample.org", "/es/", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://example.org?next=http://a.com/de/": ("example.org", "", None, "review"),
    "x://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
    "https://a.com:80/de/": ("a.com:80", "/de/", None, "review"),
    f"://{'a.' * 50_000}com/fr/{'b' * 99_999}": (
        f"{'a.' * 50_000}com",
        f"/fr/{'b' * 99_999}",
        "com/fr/",
        "allow",
    ),
    "example.org/es/": ("", "", None, "review"),
    "": ("", "", None, "review"),
    None: ("", "", None, "review"),
}


def test_handles_edge_case_urls_duplicate_rows_and_null_ids(spark):
    rows = [*enumerate(CASES), *[(None, url) for url in CASES] * 2]
    verdicts_df = apply_url_rules(
        pages(spark, rows), parse_url_rules(spark, queries.URL_RULES), default="review"
    )
    assert count_row_occurrences(verdicts_df) == Counter(
        (page_id, *CASES[url]) for page_id, url in rows
    )


@pytest.mark.parametrize("broadcast_rules", [0, 1_000], ids=["shuffled", "broadcast"])
def test_resolves_prefix_collisions_and_rule_ties(spark, broadcast_rules):
    rng = random.Random(0)

    def random_address(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_parts)))

    rules = [(rng.choice(["allow", "block"]), *random_address(3)) for _ in range(300)]
    addresses = [random_address(4) for _ in range(500)]

    def expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if re.search(rf"(^|\.){re.escape(rule_host)}$", host)
            and path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        return host, path, rule, verdict

    verdicts_df = apply_url_rules(
        pages(
            spark,
            [(n, f"http://{host}{path}") for n, (host, path) in enumerate(addresses)],
        ),
        parse_url_rules(
            spark, [f"{verdict} {host.upper()}{path}" for verdict, host, path in rules]
        ),
        prefix_bytes=1,
        broadcast_rules=broadcast_rules,
    )
    assert count_row_occurrences(verdicts_df) == Counter(
        (n, *expected_match(*address)) for n, address in enumerate(addresses)
    )


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    single_page_df = pages(spark, [(1, "http://a.org/")])
    assert apply_url_rules(
        pages(spark), parse_url_rules(spark, queries.URL_RULES)
    ).isEmpty()
    assert count_row_occurrences(
        apply_url_rules(single_page_df, parse_url_rules(spark, [])), "rule", "verdict"
    ) == {(None, "allow"): 1}
    with pytest.raises(PySparkException, match="Not a verdict: deny"):
        apply_url_rules(single_page_df, parse_url_rules(spark, ["deny org/"]))


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, sample_dir)
