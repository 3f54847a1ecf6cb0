"""Warehouse table holding every loaded row with its area and load time, with no primary key.

Assumes a single writer at a time.
"""

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quakelake.schema import WAREHOUSE_SCHEMA, build_struct
from quakelake.scratch import materialize
from quakelake.sources.files import (
    AtomicJsonState,
    PartitionedDataset,
    list_names,
    empty_dataframe,
)

# Load ID assigned to a table's initial rows.
_BASE = "base"


class WarehouseTable(Protocol):
    """Table interface used by the load jobs. A failed write leaves existing rows readable."""

    def read(self) -> DataFrame:
        """Return all rows using the stored schema. Raises if the table does not exist."""

    def count_loads(self, load_ids: Iterable[str]) -> dict[str, int]:
        """Return the row count `append_once` wrote for each given load, omitting empty loads."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` and clear its load history."""

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with the result of `transform`, which must preserve unknown columns.

        The load history is retained, so `append_once` does not duplicate earlier loads.
        """

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""

    def append_once(self, df: DataFrame, load_id: Column) -> None:
        """Append rows idempotently by load ID. Other loads are unaffected."""


def build_load_id_prefix(feed: str, load_time: dt.datetime | dt.time | None) -> str:
    """Return the part of a load ID that precedes the run date.

    Loads with the same run date are distinguished by feed and load time.
    """
    timestamp = "now" if load_time is None else load_time.isoformat()
    return f"{feed}-{''.join(filter(str.isalnum, timestamp))}-"


class FolderTable:
    """A Parquet table with one partition directory per load.

    An append renames a complete directory into place, so loads are safe to retry on any file
    system with atomic directory renames. An overwrite is written as a new generation under
    `_generations` and committed only once complete. Older generations are retained for active
    readers and can be expired. Any directory of Parquet files can be opened as a `FolderTable`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._root = spark, location
        self._generation = AtomicJsonState(spark, f"{location}/_generations")

    def location(self) -> str:
        """Return the directory containing the current data."""
        generation = self._generation.read()
        return f"{self._root}/_generations/{generation}" if generation else self._root

    def exists(self) -> bool:
        """Return whether any write to the table has completed."""
        return bool(list_names(self._spark, self.location()))

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self._root}")
        return self._spark.read.parquet(self.location(), recursiveFileLookup=True)

    def count_loads(self, load_ids: Iterable[str]) -> dict[str, int]:
        df = self._loads().read([(load_id,) for load_id in load_ids])
        return dict(df.groupBy("load_id").count().collect())

    def replace(self, df: DataFrame) -> None:
        base_df = df.select(*WAREHOUSE_SCHEMA.names)
        self._switch_to(lambda path: base_df.write.parquet(f"{path}/load_id={_BASE}"))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        path_load_id = F.regexp_extract(
            "_metadata.file_path", "/load_id=([^/]+)/[^/]+$", 1
        )
        df = transform(
            self.read().withColumn("load_id", F.nullif(path_load_id, F.lit("")))
        )
        df = df.withColumn("load_id", F.coalesce("load_id", F.lit(_BASE)))

        def write_generation(path: str) -> None:
            # Write an empty file to preserve the schema even if no rows remain.
            empty_df = empty_dataframe(self._spark, df.drop("load_id").schema)
            empty_df.write.parquet(f"{path}/load_id={_BASE}")
            df.write.parquet(path, "append", "load_id")

        self._switch_to(write_generation)

    def append(self, df: DataFrame) -> None:
        self.append_once(df, F.lit(uuid.uuid4().hex))

    def append_once(self, df: DataFrame, load_id: Column) -> None:
        if not self.exists():
            self.replace(empty_dataframe(self._spark, WAREHOUSE_SCHEMA))
        self._loads().replace(df.withColumn("load_id", load_id))

    def _loads(self) -> PartitionedDataset:
        schema = build_struct(WAREHOUSE_SCHEMA, load_id=StringType())
        return PartitionedDataset(self._spark, self.location(), schema, ["load_id"])

    def _switch_to(self, write_generation: Callable[[str], None]) -> None:
        generation = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        write_generation(f"{self._root}/_generations/{generation}")
        self._generation.commit(generation)


@dataclass(frozen=True)
class ConnectorTable:
    """A Spark catalog table or, if `name` is unset, a table identified by connector options.

    The table has no `load_id` column, so `append_once` tracks loads in the `ledger` directory, by
    default under the table path or the Spark warehouse directory. A load is recorded as pending
    before the write and considered committed once the row count increases. Retries are safe if the
    connector commits appends atomically. New data is fully materialized before an overwrite.
    """

    spark: SparkSession
    name: str | None = None
    source_format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    ledger: str | None = None

    def read(self) -> DataFrame:
        if self.name:
            return self.spark.table(self.name)
        return self.spark.read.options(**self.options).load(format=self.source_format)

    def count_loads(self, load_ids: Iterable[str]) -> dict[str, int]:
        finished_loads = self._finished_loads()
        return {
            load_id: finished_loads[load_id]
            for load_id in load_ids
            if load_id in finished_loads
        }

    def replace(self, df: DataFrame) -> None:
        self._overwrite(df, loads={})

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        self._overwrite(transform(self.read()), self._finished_loads())

    def append(self, df: DataFrame) -> None:
        # Resolve pending loads first, since recovery relies on the row count this append changes.
        self._finished_loads()
        self._write(df, "append")

    def append_once(self, df: DataFrame, load_id: Column) -> None:
        if not (ledger := self._ledger()):
            raise ValueError("A table without a name or a path needs a `ledger` folder")
        create_if_missing(self.spark, self)
        row_count = self.read().count()
        finished_loads = self._finished_loads() if row_count else {}
        new_df = df.filter(~load_id.isin(list(finished_loads)))
        if pending_loads := dict(new_df.groupBy(load_id).count().collect()):
            ledger.commit(
                {
                    "finished": finished_loads,
                    "begun": pending_loads,
                    "rows_before": row_count,
                }
            )
            self._write(new_df, "append")
            ledger.commit({"finished": finished_loads | pending_loads})

    def _ledger(self) -> AtomicJsonState | None:
        path = self.options.get("path")
        warehouse_dir = self.spark.conf.get("spark.sql.warehouse.dir")
        catalog_ledger_dir = self.name and f"{warehouse_dir}/_loads/{self.name.lower()}"
        ledger_dir = self.ledger or (f"{path}/_loads" if path else catalog_ledger_dir)
        return AtomicJsonState(self.spark, ledger_dir) if ledger_dir else None

    def _finished_loads(self) -> dict[str, int]:
        ledger = self._ledger()
        state = (ledger and ledger.read()) or {"finished": {}}
        if "begun" in state:
            if self.read().count() > state["rows_before"]:
                state["finished"] |= state["begun"]
            ledger.commit({"finished": state["finished"]})
        return state["finished"]

    def _overwrite(self, df: DataFrame, loads: dict[str, int]) -> None:
        self._write(materialize(df), "overwrite")
        if (ledger := self._ledger()) and (loads or ledger.read()):
            ledger.commit({"finished": loads})

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = (
            df.select(*WAREHOUSE_SCHEMA.names).write.mode(mode).options(**self.options)
        )
        if self.name:
            writer.saveAsTable(self.name, self.source_format)
        else:
            writer.save(format=self.source_format)


def open_table(spark: SparkSession, name: str) -> WarehouseTable:
    """Open `name` as a Parquet directory if it is a path, otherwise as a catalog table."""
    return FolderTable(spark, name) if "/" in name else ConnectorTable(spark, name)


def create_if_missing(spark: SparkSession, table: WarehouseTable) -> None:
    """Create the table if it does not exist, leaving existing rows unchanged."""
    table.append(empty_dataframe(spark, WAREHOUSE_SCHEMA))
