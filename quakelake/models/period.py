"""Infer the date ranges that a catalog covers."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.times import text_date

log = logging.getLogger(__name__)

# A gap of more than this many days between events is treated as an outage.
_MAX_GAP_DAYS = 30
# A date range is treated as misdated if both its event count and its daily rate are below these
# fractions of the values for the range with the most active dates.
_STRAY_EVENTS, _STRAY_RATE = 0.02, 0.5


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: dt.date
    last: dt.date

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1


class ObservationPeriod(NamedTuple):
    """Chronologically ordered date ranges, separated by outages."""

    stretches: tuple[DateRange, ...]

    @property
    def days(self) -> int:
        """The total number of days across all ranges."""
        return sum(date_range.days for date_range in self.stretches)

    def dates(self) -> list[dt.date]:
        """Return all dates in the period in chronological order."""
        return [
            r.first + dt.timedelta(day) for r in self.stretches for day in range(r.days)
        ]

    def holds(self, time_col: str = "time") -> Column:
        """Return whether the UTC timestamp string in `time_col` falls within the period."""
        in_period = F.lit(False)
        for date_range in self.stretches:
            in_period |= text_date(time_col).between(*date_range)
        return in_period


class _DateRangeStats(NamedTuple):
    dates: int
    events: int
    stretch: DateRange

    @property
    def rate(self) -> float:
        return self.events / self.stretch.days


def infer_observation_period(events: DataFrame) -> ObservationPeriod:
    """Return the date ranges during which the catalog was being recorded.

    Rates need a duration, and the minimum and maximum timestamps are unreliable: some events are
    dated near 1970 or a year ahead. These outliers form ranges that are both small and sparse,
    which are excluded from the observation period. The models still keep the events themselves.
    """
    date = text_date("time")
    # Aggregate into 30-day buckets, which are too short to contain an outage.
    buckets = (
        events.filter(date.isNotNull())
        .groupBy(F.floor(F.unix_date(date) / _MAX_GAP_DAYS))
        .agg(F.min(date), F.max(date), F.count_distinct(date), F.count("*"))
    )
    range_stats: list[_DateRangeStats] = []
    for _, first, last, n_dates, n_events in sorted(buckets.collect()):
        if range_stats and (first - range_stats[-1].stretch.last).days <= _MAX_GAP_DAYS:
            prev = range_stats.pop()
            first = prev.stretch.first
            n_dates = prev.dates + n_dates
            n_events = prev.events + n_events
        range_stats.append(_DateRangeStats(n_dates, n_events, DateRange(first, last)))

    baseline = max(range_stats, default=None)
    observed_ranges = []
    for stats in range_stats:
        if (
            stats.events < _STRAY_EVENTS * baseline.events
            and stats.rate < _STRAY_RATE * baseline.rate
        ):
            log.info(
                "Taking %d events from %s to %s as misdated",
                stats.events,
                *stats.stretch
            )
        else:
            observed_ranges.append(stats.stretch)
    return ObservationPeriod(tuple(observed_ranges))
