"""Test document builders. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "a",
    "copies",
    "count",
    "digest",
    "doc",
    "features",
    "fingerprint",
    "host",
    "id",
    "item",
    "leader",
    "row",
    "score",
    "size",
    "spans",
    "start",
    "target",
    "version",
    "weight",
)

_FUNCTION_WORDS = "the of and to a in is that for it".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wan zel".split()


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate deterministic sentences of pseudowords interleaved with function words."""
    rng, words = random.Random(str(seed)), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if i % 3 == 1 else word
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = generate_text("long", 60_000)

# Null, empty, blank, very long and unusual texts; duplicate rows; and null or duplicate IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b "),
    (903, LONG_TEXT),
    (904, "Ünï \N{GRINNING FACE} ΣΑΣ no\N{NO-BREAK SPACE}break\x00 a\r\nb\n\nb\n"),
    (905, generate_text("repeated")),
    (905, generate_text("repeated")),
    (906, generate_text("one of two")),
    (906, generate_text("two of two")),
    (None, generate_text("unnamed")),
    (None, None),
]


def table(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame from tuples and add all conflicting columns.

    Tuples shorter than the schema are padded with nulls.
    """
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows=()) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def pages(spark: SparkSession, rows=()) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def items(spark: SparkSession, rows=()) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row over the given columns (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_retained_rows(result_df: DataFrame, input_df: DataFrame) -> Counter:
    """Count retained (doc_id, text) pairs, asserting the schema and extra columns are unchanged."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return Counter((row.doc_id, row.text) for row in rows)
