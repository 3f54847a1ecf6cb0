"""Data quality checks and profiling for the warehouse table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from quakelake.functions import geo
from quakelake.functions.events import DEPTH_RANGE_KM, has_plausible_mag
from quakelake.functions.times import parse_utc_timestamp, utc_date
from quakelake.schema import EVENT_KEY, EVENT_SCHEMA

# Columns added to the flattened events at load time.
LOAD_COLUMNS = ("area", "insert_dt")


def check_table(
    df: DataFrame,
    expected_schema: StructType = EVENT_SCHEMA,
    *,
    row_count: int | None = None,
    required: Sequence[str] = LOAD_COLUMNS,
) -> DataFrame:
    """Validate a table and return one row per check, with `observed` and `passed` columns.

    The table must have `row_count` rows (at least one if omitted) and match `expected_schema`,
    including nested fields and types. The `required` columns must be present and non-null, and
    are the only extra columns allowed. Failed checks do not raise. All counts are computed in a
    single pass over the required columns.
    """
    actual_types = {
        name: _type_name(data_type) for name, data_type in _fields(df.schema)
    }
    present_columns = [name for name in required if name in actual_types]
    counts = df.agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(F.col(name).isNull()) for name in present_columns]).alias(
            "nulls"
        ),
    )

    row_count_ok = counts.rows > 0 if row_count is None else counts.rows == row_count
    column_count = sum(
        name in expected_schema.names or name not in required for name in df.columns
    )
    checks = [
        _check_result("row_count", "table", counts.rows, row_count_ok),
        _check_result(
            "column_count", "table", column_count, column_count == len(expected_schema)
        ),
    ]
    for name, data_type in _fields(expected_schema):
        observed = actual_types.get(name, "missing")
        checks.append(
            _check_result(
                "column_type", name, observed, observed == _type_name(data_type)
            )
        )
    for name in required:
        if name in present_columns:
            null_count = counts.nulls[present_columns.index(name)]
            checks.append(_check_result("not_null", name, null_count, null_count == 0))
        else:
            checks.append(_check_result("not_null", name, "missing", False))
    return counts.select(F.inline(F.array(*checks)))


def profile_columns(events: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of each event column per network.

    For string columns, the range is the min and max length. All columns are profiled in one scan.
    """
    leaf_types = {
        name: dtype
        for name, dtype in _fields(EVENT_SCHEMA)
        if _type_name(dtype) != "struct"
    }
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    stack_args = []
    for index, (name, dtype) in enumerate(leaf_types.items()):
        value = (
            (name, null_double)
            if dtype == StringType()
            else (null_string, F.col(name).cast("double"))
        )
        stack_args += [F.lit(index), *value]
    stacked = F.stack(F.lit(len(leaf_types)), *stack_args).alias(
        "index", "text", "number"
    )
    unpivoted = events.select("net", stacked)

    value_or_length = F.coalesce("number", F.length("text").cast("double"))
    profile = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("net", "index")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.when(value_or_length.isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count(value_or_length).alias("distinct_values"),
            F.min(value_or_length).alias("low"),
            F.max(value_or_length).alias("high"),
        )
    )
    column_name = F.get(F.lit(list(leaf_types)), "index")
    return profile.withColumn("index", column_name).withColumnRenamed(
        "index", "column_name"
    )


def value_rules() -> dict[str, Column]:
    """Map each validation rule's name to a predicate that is true for invalid rows."""
    return {
        "no_time": F.col("time").isNull(),
        "future_time": parse_utc_timestamp("time") > F.col("insert_dt"),
        "updated_early": F.col("updated") < F.col("time"),
        "mag_range": ~has_plausible_mag(),
        "position": ~geo.has_valid_location().eqNullSafe(True),
        "depth_range": ~F.col("geometry.depth").between(*DEPTH_RANGE_KM),
    }


def audit_values(history: DataFrame) -> DataFrame:
    """Return each invalid row once per violated `rule`, with its occurrence count `n`."""
    row_key = [*EVENT_KEY, "updated", "insert_dt"]
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in value_rules().items()]
    )
    return (
        history.select(*row_key, F.explode(violations).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .groupBy(*row_key, "rule")
        .agg(F.count("*").alias("n"))
    )


def count_loads(history: DataFrame) -> DataFrame:
    """Count the rows, new events, new revisions and duplicates in each load."""
    # Grouping sets give the row count and first load per load, event and revision in one scan.
    grouping_sets = [["insert_dt"], list(EVENT_KEY), [*EVENT_KEY, "updated"]]
    counts = history.groupingSets(
        grouping_sets, "insert_dt", *EVENT_KEY, "updated"
    ).agg(
        (F.grouping("insert_dt") == 0).alias("is_load"),
        (F.grouping("updated") == 0).alias("is_revision"),
        F.min("insert_dt").alias("first_load"),
        F.count("*").alias("rows"),
    )
    loads = counts.groupBy(F.col("first_load").alias("insert_dt")).agg(
        F.sum(F.when(F.col("is_load"), F.col("rows"))).alias("n"),
        F.count_if(~F.col("is_load") & ~F.col("is_revision")).alias("new_events"),
        F.count_if("is_revision").alias("new_revisions"),
    )
    return loads.withColumn("repeats", F.col("n") - F.col("new_revisions"))


def load_date() -> Column:
    """Return the UTC date on which a row was loaded, aliased as `load_date`."""
    return utc_date("insert_dt").alias("load_date")


def count_by_load_date(df: DataFrame) -> DataFrame:
    """Count rows (`n`) and distinct `events` per load date."""
    return df.groupBy(load_date()).agg(
        F.count("*").alias("n"), F.count_distinct(*EVENT_KEY).alias("events")
    )


def find_load_gaps(history: DataFrame) -> DataFrame:
    """Find the date ranges with no rows between each network's first and last load.

    `days_without_load` counts the dates in a gap with no rows from any network. Those are missed
    loads; on the remaining dates a load ran but had no data for this network.
    """
    network_dates = history.select("net", load_date()).distinct()
    # Each window partition has one row per date, regardless of the network's event volume.
    next_load_date = F.lead("load_date").over(
        Window.partitionBy("net").orderBy("load_date")
    )
    gaps = network_dates.select(
        "net",
        F.date_add("load_date", 1).alias("first_date"),
        F.date_sub(next_load_date, 1).alias("last_date"),
    ).filter(F.col("first_date") <= F.col("last_date"))
    loaded_dates = network_dates.select(
        "load_date", F.lit(True).alias("loaded")
    ).distinct()
    return (
        gaps.withColumn("load_date", F.explode(F.sequence("first_date", "last_date")))
        .join(loaded_dates, "load_date", "left")
        .groupBy(*gaps.columns)
        .agg(
            F.count("*").cast("int").alias("days"),
            F.count_if(F.col("loaded").isNull()).cast("int").alias("days_without_load"),
        )
    )


def _fields(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and data type of every field, including nested fields."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from _fields(field.dataType, f"{prefix}{field.name}.")


def _type_name(data_type: DataType) -> str:
    return "struct" if isinstance(data_type, StructType) else data_type.simpleString()


def _check_result(
    name: str, subject: str, observed: Column | int | str, passed: Column | bool
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(subject).alias("subject"),
        F.lit(observed).cast("string").alias("observed"),
        F.lit(passed).alias("passed"),
    )
