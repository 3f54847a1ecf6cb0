"""Test the secret scanner. All keys and passwords here are fake."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from quakelake.llm import queries, tables
from quakelake.llm.secret_scan import (
    RandomnessModel,
    SecretScanner,
    generate_training_samples,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    collect_retained_rows,
)

SECRET_NAME_PATTERN = "(?ia)(password|passwd|secret|token|api_?key)"
SECRET_RULES = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
ACCESS_KEY = "AKIA" + "X7" * 8
HEX_KEY = "0123456789abcdef" * 2
BARE_KEY = "q8ZxV2kLp0RtY7wN4mJc9BfH"

IDENTIFIERS = [
    "getUserAccountName",
    "internationalization",
    "maximum_retry_count",
    "DEFAULT_TIMEOUT_SECONDS",
    "content-security-policy",
    "usr/local/share/fonts",
    "AbstractSingletonFactory2",
    "annual_report_2019",
]


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return SecretScanner(
        RandomnessModel.fit(
            generate_training_samples(tables.documents(spark, sample_dir))
        )
    )


def expected_span_labels(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(matches)]


def test_pattern_spans_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "abc",
        "é\N{KEY}",
    ]
    fragments += [
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY,
        HEX_KEY[:23],
        "secret=",
        "\N{KELVIN SIGN}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    texts += ["token=token: abcdefgh", f"{LONG_TEXT} {HEX_KEY}", f"{HEX_KEY} " * 5_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_rows = queries.secret_spans(spark, str(tmp_path)).collect()

    def summarize_spans(spans: list[str]) -> tuple:
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_RULES
        ]
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    expected = Counter(
        (doc_id, *summarize_spans(expected_span_labels(text))) for doc_id, text in rows
    )
    assert Counter(row[:5] for row in result_rows) == expected
    for row in result_rows:
        assert (
            summarize_spans(re.findall("(?:assign|access|hex)[^,]+", row.spans))
            == row[1:5]
        )


def test_flags_unseen_keys_but_not_identifiers(spark, scanner):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters,
        string.ascii_letters + "+/",
        string.ascii_uppercase,
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=32))
        for alphabet in alphabets * 100
    ]
    scanned_rows = scanner.scan(
        documents(spark, enumerate(keys + IDENTIFIERS))
    ).collect()
    flagged_ids = {row.doc_id for row in scanned_rows if row.spans}
    assert len(flagged_ids) >= 0.95 * len(keys) and max(flagged_ids) < len(keys)


def test_ordinary_prose_has_no_random_tokens(spark, samples, scanner):
    scanned_rows = scanner.scan(tables.documents(spark, f"{samples}/sf0.001")).collect()
    assert "random" not in {span.kind for row in scanned_rows for span in row.spans}


def test_redaction_masks_overlapping_secrets_once(spark, scanner):
    text = f"{ACCESS_KEY} é\N{KEY} token = {HEX_KEY}.x and {BARE_KEY}"
    docs_df = documents(spark, [(1, text), *EDGE_CASE_ROWS])
    kinds = [
        span.kind for span in scanner.scan(docs_df).filter("doc_id = 1").first().spans
    ]
    assert kinds == ["access", "assign", "hex", "random"]
    expected_text = "[SECRET] é\N{KEY} [SECRET] and [SECRET]"
    assert collect_retained_rows(scanner.redact(docs_df), docs_df) == Counter(
        [(1, expected_text), *EDGE_CASE_ROWS]
    )


def test_detects_only_patterns_without_training_samples(spark):
    scanner = SecretScanner(
        RandomnessModel.fit(generate_training_samples(documents(spark)))
    )
    assert scanner.scan(documents(spark)).isEmpty()
    redacted_df = scanner.redact(documents(spark, [(1, f"{BARE_KEY} {HEX_KEY}")]), "*")
    assert count_row_occurrences(redacted_df, "text") == {(f"{BARE_KEY} *",): 1}
