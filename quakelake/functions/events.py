"""Predicates and derived columns for individual events."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTHQUAKE = "earthquake"

# Events above this magnitude are classified as strong.
STRONG_MAG = 5.0

# Values outside these ranges are placeholders or data errors.
MAG_RANGE = (-3, 10)
DEPTH_RANGE_KM = (-10, 800)


def is_earthquake() -> Column:
    """Return whether the event's type is exactly `earthquake`."""
    return F.col("type") == EARTHQUAKE


def has_plausible_mag(mag_col: str = "mag") -> Column:
    """Return whether the magnitude is within the physically possible range."""
    return F.col(mag_col).between(*MAG_RANGE)


def mag_bin() -> Column:
    """Bin the magnitude to the nearest tenth as an integer, e.g. magnitude 2.5 is bin 25."""
    return F.floor(F.col("mag").cast("double") * 10 + 0.5).cast("int")


def joules() -> Column:
    """Compute the radiated energy in joules using the Gutenberg-Richter energy relation."""
    return F.pow(F.lit(10.0), F.col("mag").cast("double") * 1.5 + 4.8)


def network_event_id() -> Column:
    """Build the event id used in `ids` lists by concatenating the network and event code."""
    return F.concat("net", "code")


def list_entries(text: Column | str) -> Column:
    """Split a list such as `,a,b,` into distinct non-empty entries. Null gives an empty array."""
    return F.array_distinct(
        F.array_remove(F.split(F.coalesce(text, F.lit("")), ","), "")
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
