"""Confidence bands and manual review flags for predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_CONFIDENCE_THRESHOLD = 0.70
MEDIUM_CONFIDENCE_THRESHOLD = 0.40
REVIEW_THRESHOLD = 0.50
BANDS = ("high", "medium", "low", "none")


def nan_to_null(confidence: Column | str) -> Column:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return F.nanvl(confidence, F.lit(None).cast("double"))


def confidence_band(confidence: Column | str) -> Column:
    """Return 'high', 'medium' or 'low', or 'none' if the model outputs no probabilities."""
    value = nan_to_null(confidence)
    return (
        F.when(value >= HIGH_CONFIDENCE_THRESHOLD, "high")
        .when(value >= MEDIUM_CONFIDENCE_THRESHOLD, "medium")
        .when(value.isNotNull(), "low")
        .otherwise("none")
    )


def is_uncertain(confidence: Column | str) -> Column:
    """Return whether the prediction needs manual review; false if the confidence is missing."""
    return F.coalesce(nan_to_null(confidence) < REVIEW_THRESHOLD, F.lit(False))
