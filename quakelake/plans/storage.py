"""Query plans that write events to each storage format and read them back."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.jobs.schedule import SCHEDULED_LOAD_TIME
from quakelake.operators.flatten import flatten_geometry, with_area, with_load_time
from quakelake.plans import sql
from quakelake.plans.common import read_warehouse_rows
from quakelake.schema import WAREHOUSE_SCHEMA
from quakelake.scratch import new_scratch_path
from quakelake.sources.inputs import QUAKE_BATCH, QUAKE_HISTORY
from quakelake.sources.json_lines import read_json_lines, write_json_lines
from quakelake.sources.landing import DAILY_FEED, in_runs, list_runs
from quakelake.sources.silver import silver_events
from quakelake.sources.warehouse import ConnectorTable


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse table as JSON Lines and read it back."""
    export_path = new_scratch_path(spark, "export")
    write_json_lines(read_warehouse_rows(spark, data_dir), export_path)
    return flatten_geometry(read_json_lines(spark, export_path, WAREHOUSE_SCHEMA))


JSON_EXPORT_SQL = f"SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.ROWS}"


def silver_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending runs to the silver layer, overwrite the latest, and read all runs back."""
    silver = silver_events(spark, new_scratch_path(spark, "silver"))
    events_df = _read_daily_runs(spark, data_dir)
    silver.replace(events_df)
    runs = list_runs(events_df)
    silver.replace(events_df.filter(in_runs(runs[-1:])), runs[-1:])
    stored_df = silver.read(runs, as_stored=True)
    return flatten_geometry(
        stored_df.select("run_date", *stored_df.drop(*silver.by).columns)
    )


SILVER_REWRITE_SQL = f"SELECT run_date, {sql.EVENT_COLUMNS}, area FROM {sql.BATCH}"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events using the schema from their Parquet files."""
    return flatten_geometry(QUAKE_HISTORY.read_as_stored(spark, data_dir))


PARQUET_SCAN_SQL = f"SELECT {sql.EVENT_COLUMNS}, loaded_at AS insert_dt FROM {sql.ROWS}"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse rows through an ORC connector and read them back."""
    options = {"path": new_scratch_path(spark, "orc")}
    table = ConnectorTable(spark, source_format="orc", options=options)
    table.replace(read_warehouse_rows(spark, data_dir))
    return flatten_geometry(table.read())


TABLE_SCAN_SQL = f"SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.ROWS}"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse rows into a catalog table, then overwrite it with the pending runs."""
    with _populated_catalog_table(spark, data_dir) as table:
        table.replace(
            with_load_time(_read_daily_runs(spark, data_dir), SCHEDULED_LOAD_TIME)
        )
        return flatten_geometry(table.read())


TABLE_OVERWRITE_SQL = f"SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.BATCH}"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load warehouse rows into a catalog table, then append pending runs without deduplicating."""
    with _populated_catalog_table(spark, data_dir) as table:
        table.append(
            with_load_time(_read_daily_runs(spark, data_dir), SCHEDULED_LOAD_TIME)
        )
        return flatten_geometry(table.read())


TABLE_APPEND_SQL = f"{TABLE_SCAN_SQL} UNION ALL {TABLE_OVERWRITE_SQL}"


def _read_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_area(QUAKE_BATCH.read(spark, data_dir)).withColumn(
        "feed", F.lit(DAILY_FEED)
    )


@contextmanager
def _populated_catalog_table(
    spark: SparkSession, data_dir: str
) -> Iterator[ConnectorTable]:
    """Yield an external table of warehouse rows and drop it on exit. Its files remain readable."""
    table_name = f"quakelake_{uuid.uuid4().hex}"
    table = ConnectorTable(
        spark, table_name, "parquet", {"path": new_scratch_path(spark, "table")}
    )
    table.replace(read_warehouse_rows(spark, data_dir))
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
