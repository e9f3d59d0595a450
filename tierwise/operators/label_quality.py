"""Label quality checks: misspellings, conflicting labels, and reviewer or model disagreement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import LEVELS, MISSING
from tierwise.functions.chains import BROKEN_HERE, CORRECT, Chain
from tierwise.functions.confidence import nan_to_null
from tierwise.functions.labels import explode_levels
from tierwise.operators.feedback import approvals
from tierwise.operators.labels import count_rows_per_class
from tierwise.runtime.sizing import broadcast_if_small
from tierwise.runtime.workspace import checkpoint

# Avoid fuzzy matching short codes such as 'P1' and 'P2', which differ by one character on purpose.
MIN_SHARED_CHARS = 3


def _unpivot_known_labels(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the levels into `level` and `label`, keeping `columns` and dropping missing labels."""
    labels = df.select(*columns, explode_levels(lambda level: {"label": F.col(level)}))
    return labels.filter(F.col("label") != MISSING)


def _deletion_variants(label: Column) -> Column:
    """Return the label and, unless it is too short, all of its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(label) + 1)
    variants = F.transform(
        positions, lambda pos: F.overlay(label, F.lit(""), pos, F.lit(1))
    )
    return F.when(F.length(label) > MIN_SHARED_CHARS, variants).otherwise(
        F.array(label)
    )


def find_misspelt_labels(tickets: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Find labels that fuzzy match a same-level label with at least `min_ratio` times as many rows.

    Two labels match if their lowercase forms are equal after deleting at most one character from
    each. This covers a deletion, insertion, substitution or transposition. The most frequent match
    is suggested, with ties broken by name. To avoid pairwise comparison, each label is joined only
    to the most frequent label for each of its deletion variants.
    """
    class_counts = checkpoint(count_rows_per_class(tickets))
    variants = class_counts.withColumn(
        "spelling", F.explode(_deletion_variants(F.lower("label")))
    )
    sort_key = F.struct((-F.col("n_rows")).alias("rarity"), "label")
    top_labels = variants.groupBy("level", "spelling").agg(
        F.min(sort_key).alias("leader")
    )
    best_match = F.min("leader")
    return (
        variants.join(top_labels, ["level", "spelling"])
        .groupBy("level", "label", "n_rows")
        .agg(
            best_match["label"].alias("suggested_label"),
            (-best_match["rarity"]).alias("n_suggested"),
        )
        .filter(F.col("label") != F.col("suggested_label"))
        .filter(F.col("n_suggested") >= min_ratio * F.col("n_rows"))
    )


def find_label_conflicts(corpus: DataFrame) -> DataFrame:
    """Find texts with conflicting labels at a level, with each label's row count and `share`.

    No model can classify all of these rows correctly. Missing labels are ignored, but empty texts
    are included. Only text hashes are shuffled, and they are pre-aggregated before the shuffle.
    """
    digests = corpus.select(
        "row_id", F.sha2("text_combined", 256).alias("text_sha256"), *LEVELS
    )
    text_window = Window.partitionBy("text_sha256", "level")
    return (
        _unpivot_known_labels(digests, "row_id", "text_sha256")
        .groupBy("text_sha256", "level", "label")
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id"))
        .withColumn("share", F.col("n_rows") / F.sum("n_rows").over(text_window))
        .filter(F.col("share") < 1)
    )


def compute_review_agreement(reviews: DataFrame) -> DataFrame:
    """Compute inter-annotator agreement per level for messages with multiple approved reviews.

    `agreement` is the probability that a review's label matches another review of the same message,
    and `chance_agreement` that it matches another review of any message. `alpha` is Krippendorff's
    alpha: 1 for full agreement, 0 for chance, and null if only one label occurs. Duplicate rows
    count once. All three are derived from label counts, which avoids generating review pairs.
    """
    verdicts = reviews.select("feedback_id", "message_id", "verdict", *LEVELS)
    approved = approvals(verdicts.dropna(subset="message_id")).distinct()
    votes = F.col("votes")
    total_votes = F.col("panel")
    label_counts = (
        _unpivot_known_labels(approved, "message_id")
        .groupBy("message_id", "level", "label")
        .agg(F.count("*").alias("votes"))
        .withColumn(
            "panel", F.sum(votes).over(Window.partitionBy("message_id", "level"))
        )
        .filter(total_votes > 1)
        .groupBy("level", "label")
        .agg(
            F.sum(votes * (votes - 1.0) / (total_votes - 1)).alias("agreed"),
            F.sum(votes).alias("n"),
        )
    )
    n_reviews = F.sum("n")
    n_matching_pairs = F.sum(F.col("n") * (F.col("n") - 1.0))
    agreement_rates = label_counts.groupBy("level").agg(
        n_reviews.alias("n_reviews"),
        (F.sum("agreed") / n_reviews).alias("agreement"),
        (n_matching_pairs / (n_reviews * (n_reviews - 1.0))).alias("chance_agreement"),
    )
    alpha = 1 - F.try_divide(1 - F.col("agreement"), 1 - F.col("chance_agreement"))
    return agreement_rates.withColumn("alpha", alpha)


def find_contradicted_labels(
    predictions: DataFrame, chain: Chain = Chain()
) -> DataFrame:
    """Find held-out rows where a model confidently predicts a label other than the given one.

    Each row is evaluated at its first incorrect level. The threshold, `usual_confidence`, is the
    mean confidence of the correct predictions of the suggested class, which adjusts for classes
    with consistently high or low confidence. Rows without a confidence or a threshold are
    excluded.
    """
    states = chain.states()

    def get_level_columns(level: str) -> dict[str, Column]:
        return {
            "label": chain.truth(level),
            "suggested_label": chain.prediction(level),
            "confidence": nan_to_null(f"{level}_conf"),
            "state": states[level],
        }

    level_predictions = predictions.select(
        "row_id", explode_levels(get_level_columns, chain.levels)
    )
    join_keys = ["level", "suggested_label"]
    correct_predictions = level_predictions.filter(F.col("state") == CORRECT)
    thresholds = correct_predictions.groupBy(*join_keys).agg(
        F.avg("confidence").alias("usual_confidence")
    )
    return (
        level_predictions.filter(F.col("state") == BROKEN_HERE)
        .join(broadcast_if_small(thresholds), join_keys)
        .filter(F.col("confidence") >= F.col("usual_confidence"))
        .select(
            "row_id",
            "level",
            "label",
            "suggested_label",
            "confidence",
            "usual_confidence",
        )
    )
