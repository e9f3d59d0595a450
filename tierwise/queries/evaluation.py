"""Evaluation queries over each model's held-out predictions in `label_chains`."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import LEVELS
from tierwise.operators import calibration, metrics
from tierwise.operators.comparison import compare_models
from tierwise.plans.evaluation import evaluate
from tierwise.runtime.workspace import new_output_path
from tierwise.sources.tables import read_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_chains")


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_level_outcomes(_predictions(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all evaluation reports and return summary metrics per model and level."""
    scores = evaluate(_predictions(spark, data_dir), new_output_path(spark, "reports"))
    return scores.select(
        "model",
        "level",
        "n_samples",
        "accuracy",
        "level_accuracy",
        "f1_macro",
        "chained_accuracy",
    )


def chained_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's chained score and per-level states."""
    state_columns = (f"{level}_state" for level in LEVELS)
    scored = metrics.score_rows(_predictions(spark, data_dir))
    return scored.select("case_id", "model", *state_columns, "score")


def chained_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's primary metric, in which an incorrect label fails all lower levels."""
    return metrics.chained_accuracy(_predictions(spark, data_dir))


def chain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label chains that are correct, fail at the level or fail earlier, per model and level."""
    return metrics.compute_chain_breakdown(_load_outcomes(spark, data_dir))


def level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 per model and level."""
    return metrics.compute_level_metrics(_load_outcomes(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with summary rows."""
    return metrics.build_classification_report(_load_outcomes(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix per model and level, including zero-count cells."""
    return metrics.build_confusion_matrix(_load_outcomes(spark, data_dir))


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first ten misclassified cases, with a message excerpt."""
    return metrics.get_first_errors(_predictions(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on their shared test cases."""
    return compare_models(_predictions(spark, data_dir))


def confidence_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed accuracy for the high, medium and low confidence bands."""
    return calibration.compute_band_accuracy(_predictions(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and accuracy of the cases that could skip review at each threshold."""
    return calibration.sweep_thresholds(_predictions(spark, data_dir))
