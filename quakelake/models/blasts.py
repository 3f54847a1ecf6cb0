"""Distinguish quarry blasts and explosions from earthquakes.

Blasts are shallow, have modest magnitudes, and occur during daylight hours on weekdays.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.functions import geo
from quakelake.functions.events import EARTHQUAKE
from quakelake.functions.times import SECONDS_PER_DAY, text_seconds, utc_date
from quakelake.models.classifier import Classifier, clip

BLAST_TYPES = ("quarry blast", "explosion")

_SATURDAY = 5


def build_blast_examples(events: DataFrame) -> DataFrame:
    """Return the earthquakes and blasts that have a non-null time, labeled with `is_blast`."""
    is_usable = F.col("time").isNotNull() & F.col("type").isin(EARTHQUAKE, *BLAST_TYPES)
    return (
        events.filter(is_usable)
        .withColumn("is_blast", F.col("type") != EARTHQUAKE)
        .drop("type")
    )


def blast_model(model_dir: str) -> Classifier:
    """Build a blast classifier for flattened events, using `mag`, `geometry`, `time` and `net`."""
    solar_offset_s = clip(geo.longitude(), -180, 180) / 360 * SECONDS_PER_DAY
    solar_seconds = text_seconds("time") + solar_offset_s
    sun_angle = solar_seconds / SECONDS_PER_DAY * 2 * math.pi
    centered_mag = clip("mag", -1, 6) - 2
    features = {
        "depth": F.asinh(clip("geometry.depth", -5, 50)) - 2,
        "near_surface": F.col("geometry.depth") < 2,
        "sun_cos": F.cos(sun_angle),
        "sun_sin": F.sin(sun_angle),
        "weekend": F.weekday(utc_date(F.timestamp_seconds(solar_seconds))) >= _SATURDAY,
        "mag": centered_mag,
        "mag_squared": centered_mag * centered_mag,
        "net": F.col("net"),
    }
    return Classifier("is_blast", features, model_dir)
