"""Confidence calibration metrics and the accuracy/coverage trade-off of confidence thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.arrays import literal_array
from tierwise.functions.chains import Chain
from tierwise.functions.confidence import confidence_band, is_uncertain, nan_to_null
from tierwise.functions.labels import explode_levels


def compute_band_accuracy(predictions: DataFrame, chain: Chain = Chain()) -> DataFrame:
    """Compute prediction accuracy per model, level and confidence band."""
    level_results = explode_levels(
        lambda level: {
            "applies": chain.applies(level),
            "is_right": chain.truth(level) == chain.prediction(level),
            "confidence": nan_to_null(f"{level}_conf"),
        },
        chain.levels,
    )
    return (
        predictions.select("model", level_results)
        .filter("applies")
        .groupBy("model", "level", confidence_band("confidence").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_right").alias("n_correct"),
            (F.count_if("is_right") / F.count("*")).alias("accuracy"),
            F.avg("confidence").alias("mean_confidence"),
            F.count_if(is_uncertain("confidence")).alias("n_uncertain"),
        )
    )


def sweep_thresholds(
    predictions: DataFrame,
    threshold_pcts: Sequence[int] = range(0, 101, 10),
    chain: Chain = Chain(),
) -> DataFrame:
    """Compute coverage and accuracy per model and threshold for rows that meet it at every level.

    Rows are first aggregated by the highest threshold they meet, so only the aggregated counts
    are exploded and summed for each threshold.
    """
    confidences = (nan_to_null(f"{level}_conf") for level in chain.levels)
    # Nulls sort first, so a row with a missing confidence meets no threshold.
    min_confidence = F.get(F.sort_array(F.array(*confidences)), 0)
    descending = sorted(threshold_pcts, reverse=True)
    highest_met = F.coalesce(
        *(F.when(F.col("weakest") >= pct / 100, pct) for pct in descending)
    )
    counts = (
        predictions.withColumn("weakest", min_confidence)
        .select("model", highest_met.alias("reached"), chain.points().alias("points"))
        .groupBy("model", "reached")
        .agg(F.count("*").alias("n_rows"), F.sum("points").alias("points"))
    )
    is_accepted = F.col("reached") >= F.col("threshold_pct")
    n_accepted = F.sum(F.when(is_accepted, F.col("n_rows")).otherwise(0))
    accepted_points = F.sum(F.when(is_accepted, F.col("points")))
    return (
        counts.withColumn(
            "threshold_pct", F.explode(literal_array(threshold_pcts, "int"))
        )
        .groupBy("model", "threshold_pct")
        .agg(
            n_accepted.alias("n_accepted"),
            (n_accepted / F.sum("n_rows")).alias("coverage"),
            chain.mean_score(accepted_points, n_accepted).alias("chained_accuracy"),
        )
    )
