"""Predict which automatic magnitudes will change on analyst review.

An initial solution is unreliable when few stations recorded the event or its azimuthal gap is wide.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import first_per_key
from quakelake.functions.events import has_plausible_mag
from quakelake.models.classifier import Classifier, clip
from quakelake.operators.revisions import ARRIVAL_ORDER_COLUMNS

# A magnitude is labelled as changed if the absolute difference exceeds this threshold.
MAG_CHANGE_THRESHOLD = 0.195

_INPUT_COLUMNS = ("mag", "nst", "gap", "dmin", "rms", "net", "magType")


def build_revision_examples(features: DataFrame) -> DataFrame:
    """Return the first version of each id that went from automatic to reviewed.

    The `changed` label indicates whether its magnitude was revised by more than the threshold.
    """
    order_by = ["updated", *ARRIVAL_ORDER_COLUMNS]
    versions = features.select(
        "id",
        *ARRIVAL_ORDER_COLUMNS,
        *[f"properties.{name}" for name in ("updated", *_INPUT_COLUMNS)],
        F.lower("properties.status").alias("status"),
    ).filter(has_plausible_mag())
    latest = F.max_by(F.struct("mag", "status"), F.struct(*order_by)).alias("last")
    return (
        first_per_key(
            versions,
            ["id"],
            order_by,
            ["received_at", "status", *_INPUT_COLUMNS],
            latest,
        )
        .filter((F.col("status") == "automatic") & (F.col("last.status") == "reviewed"))
        .withColumn(
            "changed", F.abs(F.col("last.mag") - F.col("mag")) > MAG_CHANGE_THRESHOLD
        )
        .drop("status", "last")
    )


def revision_model(model_dir: str) -> Classifier:
    """Build a classifier of initial solutions (flattened events or `build_revision_examples`)."""
    scaled_mag = clip("mag", -2, 7) / 2 - 1
    features = {
        "stations": F.log(clip("nst", 3, 500) / 16) * 2,
        "gap": (clip("gap", 0, 360) - 140) / 50,
        "nearest_station": F.log(clip("dmin", 0.001, 20) / 0.05) / 2,
        "residual": F.log(clip("rms", 0.01, 2) / 0.2) / 2,
        "mag": scaled_mag,
        "mag_squared": scaled_mag * scaled_mag,
        "net": F.col("net"),
        "scale": F.lower("magType"),
    }
    return Classifier("changed", features, model_dir)
