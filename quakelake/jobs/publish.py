"""Jobs that build reports and derived tables from the warehouse table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quakelake.operators.reports import StandardReports
from quakelake.operators.revisions import compact_history
from quakelake.sources.files import PartitionedDataset
from quakelake.sources.warehouse import WarehouseTable, open_table


def run_reports(
    spark: SparkSession, table: str | WarehouseTable, as_of: dt.date
) -> dict[str, DataFrame]:
    """Build the nine standard reports for a table name or instance. Raises if it is unreadable.

    Eight reports share a single table scan. The strong events report uses a separate scan, which
    skips the parts of the table that contain no strong events.
    """
    events = (open_table(spark, table) if isinstance(table, str) else table).read()
    return StandardReports.over(events).sharing_one_scan().by_name(as_of)


def write_catalog(history: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with each event's current row, partitioned by month, and read it back."""
    events = compact_history(history)
    catalog = PartitionedDataset(
        history.sparkSession, folder, events.schema, ["event_month"]
    )
    # Without the hint, every task would write a small file to every month partition.
    catalog.replace_all(events.hint("rebalance", "event_month"))
    return catalog.read()
