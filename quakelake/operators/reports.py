"""The nine standard reports on frequency and magnitude by area and day.

Reports count warehouse table rows, including duplicates and revisions. A null area or date forms
its own group, and only the first report filters by event type.
"""

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.events import EARTHQUAKE, STRONG_MAG
from quakelake.functions.times import text_date
from quakelake.operators.flatten import with_area
from quakelake.scratch import materialize

# Lookback for "last week": from this many days before the as-of date through that date, inclusive.
RECENT_DAYS = 7

# Maps each (name, type) in the stacked schema to the report columns that populate it.
_STACKED_COLUMNS = {
    ("day", "date"): {"earthquake_date"},
    ("area", "string"): {"area"},
    ("n", "bigint"): {"earthquake_count", "frequency"},
    ("value", "double"): {
        "avg_mag",
        "average_earthquakes_per_day",
        "average_earthquakes_per_day_per_region",
        "mag",
        "intensity",
    },
}


@dataclass(frozen=True)
class StandardReports:
    """The standard reports for an events table. Create with `StandardReports.over(events)`.

    `tallies` holds partial aggregates, each covering `n` events with the same day, area and type.
    By default it has one row per event, and each report reads only the columns it needs.
    """

    events: DataFrame
    tallies: DataFrame

    @classmethod
    def over(cls, events: DataFrame) -> "StandardReports":
        """Create reports from flattened events, deriving `area` from `place` if it is absent."""
        if "area" not in events.columns:
            events = with_area(events)
        partial_aggregates = events.select(
            "time",
            "area",
            "type",
            F.lit(1).alias("n"),
            F.col("mag").isNotNull().cast("int").alias("rated"),
            F.col("mag").cast("double").alias("mag_sum"),
            F.col("mag").alias("max_mag"),
        )
        return cls(events, partial_aggregates)

    def sharing_one_scan(self) -> "StandardReports":
        """Return a copy with `tallies` pre-aggregated and materialized for reuse across reports."""
        totals = self.tallies.groupBy(
            F.substring("time", 1, 10).alias("time"), "area", "type"
        ).agg(
            *[F.sum(name).alias(name) for name in ("n", "rated", "mag_sum")],
            F.max("max_mag").alias("max_mag"),
        )
        return replace(self, tallies=materialize(totals))

    def count_by_area(self, event_type: str = EARTHQUAKE) -> DataFrame:
        """Report 1: Count rows of the given event type per area."""
        filtered = self.tallies.filter(F.col("type") == event_type)
        return filtered.groupBy("area").agg(F.sum("n").alias("earthquake_count"))

    def avg_mag_by_area(self) -> DataFrame:
        """Report 2: Compute the mean magnitude per area, or null if all its magnitudes are null."""
        return self.tallies.groupBy("area").agg(_mean_mag().alias("avg_mag"))

    def count_by_day(self) -> DataFrame:
        """Report 3: Count rows per UTC date."""
        return self.tallies.groupBy(event_date()).agg(
            F.sum("n").alias("earthquake_count")
        )

    def count_by_day_area(self) -> DataFrame:
        """Report 4: Count rows per UTC date and area."""
        return self.tallies.groupBy(event_date(), "area").agg(
            F.sum("n").alias("earthquake_count")
        )

    def avg_daily_count(self) -> DataFrame:
        """Report 5: Compute the mean daily row count, excluding dates with no rows."""
        mean = F.avg("earthquake_count").alias("average_earthquakes_per_day")
        return self.count_by_day().agg(mean)

    def avg_count_by_day_area(self) -> DataFrame:
        """Report 6: Return the "average" count per date and area, which is just the group's count."""
        mean = F.col("earthquake_count").cast("double")
        return self.count_by_day_area().select(
            "earthquake_date",
            "area",
            mean.alias("average_earthquakes_per_day_per_region"),
        )

    def strongest_recent_area(
        self, as_of: dt.date, days: int = RECENT_DAYS
    ) -> DataFrame:
        """Report 7: Return the area of the strongest event from `as_of - days` through `as_of`."""
        # Timestamp strings sort chronologically, and comparing them allows predicate pushdown.
        start, end = (str(as_of + dt.timedelta(days=offset)) for offset in (-days, 1))
        recent = self.tallies.filter((F.col("time") >= start) & (F.col("time") < end))
        return (
            recent.orderBy(F.desc("max_mag"), F.asc_nulls_last("area"))
            .limit(1)
            .select("area")
        )

    def strong_events(self, threshold: float = STRONG_MAG) -> DataFrame:
        """Report 8: Return the area and magnitude of rows with a magnitude above `threshold`."""
        # Compare as floats: widened to double, a stored 5.4 would exceed a threshold of 5.4.
        exceeds_threshold = F.col("mag") > F.lit(threshold).cast("float")
        return self.events.filter(exceeds_threshold).select("area", "mag")

    def most_active_area(self, top_n: int = 1) -> DataFrame:
        """Report 9: Return the `top_n` areas by row count, with mean magnitude as the tiebreaker."""
        areas = self.tallies.groupBy("area").agg(
            F.sum("n").alias("frequency"), _mean_mag().alias("intensity")
        )
        order_by = [F.desc("frequency"), F.desc("intensity"), F.asc_nulls_last("area")]
        return areas.orderBy(*order_by).limit(top_n)

    def by_name(self, as_of: dt.date) -> dict[str, DataFrame]:
        """Return all nine reports in order, keyed by name."""
        return {
            "count_by_area": self.count_by_area(),
            "avg_mag_by_area": self.avg_mag_by_area(),
            "count_by_day": self.count_by_day(),
            "count_by_day_area": self.count_by_day_area(),
            "avg_daily_count": self.avg_daily_count(),
            "avg_count_by_day_area": self.avg_count_by_day_area(),
            "strongest_recent_area": self.strongest_recent_area(as_of),
            "strong_events": self.strong_events(),
            "most_active_area": self.most_active_area(),
        }


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the reports into one table of `report` (its number), `day`, `area`, `n` and `value`."""

    def align_schema(number: int, report: DataFrame) -> DataFrame:
        columns = [F.lit(number).alias("report")]
        for (name, sql_type), sources in _STACKED_COLUMNS.items():
            source = next(map(F.col, sources.intersection(report.columns)), F.lit(None))
            columns.append(source.cast(sql_type).alias(name))
        return report.select(*columns)

    aligned = [
        align_schema(number, report)
        for number, report in enumerate(reports.values(), 1)
    ]
    return reduce(DataFrame.union, aligned)


def day_area_overview(events: DataFrame) -> DataFrame:
    """Compute row, earthquake and strong event counts and magnitude stats per date and area."""
    return events.groupBy(event_date(), "area").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("type") == EARTHQUAKE).alias("earthquakes"),
        F.count_if(F.col("mag") > STRONG_MAG).alias("strong"),
        F.avg("mag").alias("avg_mag"),
        F.max("mag").alias("max_mag"),
    )


def event_date() -> Column:
    """Return the UTC date of a flattened event, aliased as `earthquake_date`."""
    return text_date("time").alias("earthquake_date")


def _mean_mag() -> Column:
    return F.try_divide(F.sum("mag_sum"), F.sum("rated"))
