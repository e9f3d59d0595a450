"""Test that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tierwise.errors import InvalidInputError
from tierwise.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    labels,
    labels_sql,
    monitoring,
    monitoring_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)

STATEMENTS = {
    labels.normalize_labels: labels_sql.NORMALIZED_LABELS,
    labels.dropped_row_report: labels_sql.DROPPED_ROWS,
    labels.data_summary: labels_sql.DATA_SUMMARY,
    labels.label_distribution: labels_sql.LABEL_DISTRIBUTION,
    labels.label_path_counts: labels_sql.LABEL_PATHS,
    labels.misspelt_labels: labels_sql.MISSPELT_LABELS,
    labels.class_weights: labels_sql.CLASS_WEIGHTS,
    labels.level_training_sets: labels_sql.LEVEL_TRAINING_SETS,
    labels.split_quotas: labels_sql.SPLIT_QUOTAS,
    text.clean_content: text_sql.CLEANED_CONTENTS,
    text.clean_summary: text_sql.CLEANED_SUMMARIES,
    text.split_quoted_chains: text_sql.QUOTED_CHAIN_FRAGMENTS,
    text.strip_boilerplate: text_sql.CONTENTS_WITHOUT_FOOTERS,
    text.dedup_ticket_fragments: text_sql.DEDUPED_CONTENTS,
    text.build_training_corpus: text_sql.TRAINING_CORPUS,
    text.prepare_messages: text_sql.PREPARED_MESSAGES,
    text.label_conflicts: text_sql.LABEL_CONFLICTS,
    text.train_serve_skew: text_sql.TRAIN_SERVE_SKEW,
    features.parent_one_hot: features_sql.PARENT_BLOCKS,
    evaluation.evaluate_models: evaluation_sql.SCORE_SHEET,
    evaluation.chained_score_rows: evaluation_sql.CHAINED_SCORES,
    evaluation.chained_accuracy: evaluation_sql.CHAINED_ACCURACY,
    evaluation.chain_breakdown: evaluation_sql.CHAIN_BREAKDOWN,
    evaluation.level_metrics: evaluation_sql.LEVEL_METRICS,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.error_analysis: evaluation_sql.FIRST_ERRORS,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON,
    evaluation.confidence_band_accuracy: evaluation_sql.BAND_ACCURACY,
    evaluation.confidence_threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    monitoring.merge_current_predictions: monitoring_sql.CURRENT_PREDICTIONS,
    monitoring.merge_feedback_store: monitoring_sql.APPROVED_LABELS,
    monitoring.review_agreement: monitoring_sql.REVIEW_AGREEMENT,
    monitoring.review_queue: monitoring_sql.REVIEW_QUEUE,
    monitoring.prediction_drift: monitoring_sql.PREDICTION_DRIFT,
    monitoring.performance_monitor: monitoring_sql.WEEKLY_PERFORMANCE,
    monitoring.retraining_alerts: monitoring_sql.RETRAINING_ALERTS,
    monitoring.unseen_predicted_paths: monitoring_sql.UNSEEN_PATHS,
}
STREAM_STATEMENTS = {
    streams.stream_dedup_fragments: text_sql.DEDUPED_CONTENTS,
    streams.stream_confidence_bands: streams_sql.DAILY_BANDS,
    streams.stream_feedback_scores: streams_sql.MATCHED_FEEDBACK,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), STATEMENTS[query], small_dir)


@pytest.mark.parametrize("query", STATEMENTS | STREAM_STATEMENTS)
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(
        query(spark, odd_dir), (STATEMENTS | STREAM_STATEMENTS)[query], odd_dir
    )


@pytest.mark.parametrize("query", STATEMENTS | STREAM_STATEMENTS)
def test_handles_empty_tables(spark, empty_dir, query):
    if query is text.build_training_corpus:
        with pytest.raises(InvalidInputError, match="no rows"):
            query(spark, empty_dir)
    else:
        statement = (STATEMENTS | STREAM_STATEMENTS)[query]
        assert_matches_sql(query(spark, empty_dir), statement, empty_dir)
