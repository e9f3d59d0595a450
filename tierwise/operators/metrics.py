"""Evaluation metrics for predicted label chains, for any number of models at once.

`count_level_outcomes` aggregates the predictions into counts per label pair. Reports that take
`outcomes` are derived from those counts rather than from the predictions themselves.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.chains import (
    BROKEN_EARLIER,
    BROKEN_HERE,
    CORRECT,
    NOT_APPLICABLE,
    Chain,
)
from tierwise.functions.confidence import nan_to_null
from tierwise.functions.labels import explode_levels
from tierwise.operators.ranking import top_n_per_key
from tierwise.runtime.workspace import checkpoint

MODEL_LEVEL_KEY = ["model", "level"]
CLASS_SCORES = ("precision", "recall", "f1_score")
EXCERPT_LENGTH = 120


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("n_rows")).otherwise(0)


def score_rows(predictions: DataFrame, chain: Chain = Chain()) -> DataFrame:
    """Add each level's state and the row's chained `score`."""
    states = {f"{level}_state": state for level, state in chain.states().items()}
    return predictions.withColumns({**states, "score": chain.score()})


def chained_accuracy(predictions: DataFrame, chain: Chain = Chain()) -> DataFrame:
    """Compute the row count and mean chained score per model."""
    mean_score = chain.mean_score(F.sum(chain.points()), F.count("*"))
    return predictions.groupBy("model").agg(
        F.count("*").alias("n_rows"), mean_score.alias("chained_accuracy")
    )


def mean_chained_score(predictions: DataFrame, chain: Chain = Chain()) -> float:
    """Return the chained accuracy over all rows, or 0 if the input is empty."""
    return (
        predictions.agg(chain.mean_score(F.sum(chain.points()), F.count("*"))).first()[
            0
        ]
        or 0.0
    )


def count_level_outcomes(predictions: DataFrame, chain: Chain = Chain()) -> DataFrame:
    """Count rows and sum chained points per model, level, true label, predicted label and state."""
    states = chain.states()
    outcome = explode_levels(
        lambda level: {
            "true_label": chain.truth(level),
            "predicted_label": chain.prediction(level),
            "state": states[level],
        },
        chain.levels,
    )
    return (
        predictions.withColumn("points", chain.points())
        .select("model", "points", outcome)
        .groupBy(*MODEL_LEVEL_KEY, "true_label", "predicted_label", "state")
        .agg(F.count("*").alias("n_rows"), F.sum("points").alias("points"))
    )


def compute_chain_breakdown(outcomes: DataFrame) -> DataFrame:
    """Count the rows in each chain state and compute `level_accuracy` per model and level."""
    state = F.col("state")
    return (
        outcomes.groupBy(*MODEL_LEVEL_KEY)
        .agg(
            F.sum(_row_count_if(state == CORRECT)).alias("correct"),
            F.sum(_row_count_if(state == BROKEN_HERE)).alias("broken_at_this_level"),
            F.sum(_row_count_if(state == BROKEN_EARLIER)).alias(
                "broken_at_earlier_level"
            ),
            F.sum(_row_count_if(state == NOT_APPLICABLE)).alias("not_applicable"),
            F.sum(_row_count_if(state != NOT_APPLICABLE)).alias("applicable_total"),
        )
        .withColumn("level_accuracy", _safe_divide("correct", "applicable_total"))
    )


def compute_class_scores(outcomes: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 for each true or predicted class in labelled rows.

    Rows without ground truth yield an all-zero null class, so their level stays in the output.
    """
    is_applicable = F.col("state") != NOT_APPLICABLE
    class_name = F.col("class_name")
    truth = F.col("true_label")
    prediction = F.col("predicted_label")
    labels = F.when(
        is_applicable, F.array_distinct(F.array_compact(F.array(truth, prediction)))
    )
    counts = (
        outcomes.withColumn("class_name", F.explode_outer(labels))
        .groupBy(*MODEL_LEVEL_KEY, "class_name")
        .agg(
            F.sum(_row_count_if(class_name == truth)).alias("support"),
            F.sum(_row_count_if(class_name == prediction)).alias("n_predicted"),
            F.sum(_row_count_if(is_applicable & (truth == prediction))).alias(
                "n_correct"
            ),
        )
    )
    return counts.withColumns(
        {
            "precision": _safe_divide("n_correct", "n_predicted"),
            "recall": _safe_divide("n_correct", "support"),
            "f1_score": _safe_divide(
                2 * F.col("n_correct"), F.col("support") + F.col("n_predicted")
            ),
        }
    )


def compute_level_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute accuracy and macro-averaged scores per model and level, ignoring earlier levels."""

    def macro_average(score: str) -> Column:
        """Average over classes, summing as decimals so the result is independent of row order."""
        total = F.sum(F.col(score).cast("decimal(20,18)")).cast("double")
        return _safe_divide(total, F.count("class_name"))

    return (
        compute_class_scores(outcomes)
        .groupBy(*MODEL_LEVEL_KEY)
        .agg(
            F.sum("support").alias("n_samples"),
            _safe_divide(F.sum("n_correct"), F.sum("support")).alias("accuracy"),
            macro_average("precision").alias("precision_macro"),
            macro_average("recall").alias("recall_macro"),
            macro_average("f1_score").alias("f1_macro"),
        )
    )


def build_classification_report(outcomes: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus three summary rows per model and level.

    The 'accuracy' row repeats the accuracy in all four metric columns.
    """
    scores = compute_class_scores(outcomes.filter(F.col("state") != NOT_APPLICABLE))
    support = F.col("support").cast("double")
    accuracy = F.sum("n_correct") / F.sum(support)

    def build_summary(name: str, values: list[Column]) -> Column:
        metrics = (
            value.alias(column)
            for value, column in zip(values, (*CLASS_SCORES, "support"))
        )
        return F.struct(F.lit(name).alias("class_name"), *metrics)

    macro_avgs = [F.avg(score) for score in CLASS_SCORES]
    weighted_avgs = [
        F.sum(F.col(score) * support) / F.sum(support) for score in CLASS_SCORES
    ]
    summaries = F.array(
        build_summary("accuracy", [accuracy] * 4),
        build_summary("macro avg", [*macro_avgs, F.sum(support)]),
        build_summary("weighted avg", [*weighted_avgs, F.sum(support)]),
    )
    class_rows = scores.select(
        *MODEL_LEVEL_KEY,
        F.lit("class").alias("row_kind"),
        "class_name",
        *CLASS_SCORES,
        support,
    )
    summary_rows = (
        scores.groupBy(*MODEL_LEVEL_KEY)
        .agg(summaries.alias("summaries"))
        .select(
            *MODEL_LEVEL_KEY, F.lit("summary").alias("row_kind"), F.inline("summaries")
        )
    )
    return class_rows.unionByName(summary_rows)


def build_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Build a dense confusion matrix per model and level, filling empty cells with zero."""
    cell_key = [*MODEL_LEVEL_KEY, "true_label", "predicted_label"]
    counts = checkpoint(
        outcomes.filter(F.col("state") != NOT_APPLICABLE)
        .groupBy(*cell_key)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    label = F.explode(F.array_compact(F.array("true_label", "predicted_label")))
    matrix_window = Window.partitionBy(*MODEL_LEVEL_KEY)
    indexed_labels = (
        counts.select(*MODEL_LEVEL_KEY, label.alias("label"))
        .distinct()
        .withColumn("index", F.row_number().over(matrix_window.orderBy("label")) - 1)
    )
    cells = (
        indexed_labels.withColumn("last_index", F.max("index").over(matrix_window))
        .withColumn("predicted_index", F.explode(F.sequence(F.lit(0), "last_index")))
        .withColumnsRenamed({"label": "true_label", "index": "true_index"})
    )
    predicted_labels = indexed_labels.withColumnsRenamed(
        {"label": "predicted_label", "index": "predicted_index"}
    )
    return (
        cells.join(predicted_labels, [*MODEL_LEVEL_KEY, "predicted_index"])
        .join(counts, cell_key, "left")
        .select(
            *cell_key,
            "true_index",
            "predicted_index",
            F.zeroifnull("n_rows").alias("n_rows"),
        )
    )


def score_sheet(outcomes: DataFrame, chain: Chain = Chain()) -> DataFrame:
    """Extend `compute_level_metrics` with the share of unbroken chains and chained accuracy.

    Every level covers all of a model's rows, so any level's points give the model's accuracy.
    """
    state = F.col("state")
    chain_metrics = outcomes.groupBy(*MODEL_LEVEL_KEY).agg(
        _safe_divide(
            F.sum(_row_count_if(state == CORRECT)),
            F.sum(_row_count_if(state != NOT_APPLICABLE)),
        ).alias("level_accuracy"),
        chain.mean_score(F.sum("points"), F.sum("n_rows")).alias("chained_accuracy"),
    )
    return compute_level_metrics(outcomes).join(chain_metrics, MODEL_LEVEL_KEY)


def get_first_errors(
    predictions: DataFrame, limit: int = 10, chain: Chain = Chain()
) -> DataFrame:
    """Return each model's first misclassified cases by `case_id`, with an excerpt for manual review.

    The root label is required, so a root mismatch is an error even if the ground truth is missing.
    """
    root, *lower_levels = chain.levels
    is_root_wrong = ~F.equal_null(chain.truth(root), chain.prediction(root))
    text = F.coalesce(F.nullif("ticket_summary", F.lit("")), "text_combined", F.lit(""))
    errors = predictions.filter(
        reduce(or_, map(chain.is_wrong, lower_levels), is_root_wrong)
    ).select(
        "model",
        "case_id",
        "ticket_id",
        F.substring(text, 1, EXCERPT_LENGTH).alias("message_excerpt"),
        *(
            get_label(level)
            for level in chain.levels
            for get_label in (chain.truth, chain.prediction)
        ),
        F.bround(nan_to_null(f"{root}_conf"), 3).alias(f"{root}_conf"),
    )
    return top_n_per_key(errors, ["model"], ["case_id"], limit, "place").drop("place")
