"""Tests for physical query plans, treating tables as too large to repartition or broadcast."""

import re

import pytest
from tierwise.queries import evaluation, features, labels, monitoring, text
from tierwise.runtime import sizing, workspace
from tierwise.sources.tables import read_table


@pytest.fixture
def plan_of(spark, monkeypatch, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (labels.normalize_labels, 0),
        (labels.stratified_split, 0),
        (text.clean_content, 0),
        (text.prepare_messages, 0),
        (text.dedup_ticket_fragments, 3),
        (features.summary_term_counts, 0),
        (features.term_statistics, 4),
        (features.tfidf_weights, 0),
        (features.parent_one_hot, 0),
        (evaluation.chained_accuracy, 1),
        (evaluation.error_analysis, 1),
        (evaluation.model_comparison, 3),
    ],
)
def test_number_of_shuffles(spark, odd_dir, plan_of, query, n_shuffles):
    assert (
        plan_operators(plan_of(query(spark, odd_dir))).count("Exchange") == n_shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.confusion_matrix,
        evaluation.confidence_threshold_sweep,
        monitoring.prediction_drift,
        monitoring.unseen_predicted_paths,
    ],
)
def test_grid_queries_avoid_cross_joins(spark, odd_dir, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, odd_dir)))


def test_label_reports_push_down_filter_and_prune_text_columns(spark, odd_dir, plan_of):
    plan = plan_of(labels.class_weights(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(type_2)]" in plan
    assert "ReadSchema: struct<type_2:string,type_3:string,type_4:string>" in plan


def test_dedup_does_not_partition_by_ticket_id_alone(spark, odd_dir, plan_of):
    plan = plan_of(text.dedup_ticket_fragments(spark, odd_dir))
    assert not re.search(r"hashpartitioning\(ticket_id#\w+, \d+\)", plan)
    assert "partial_min" in plan


def test_error_analysis_applies_group_limit_before_shuffle(spark, odd_dir, plan_of):
    operators = plan_operators(plan_of(evaluation.error_analysis(spark, odd_dir)))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_broadcasts_only_dataframes_within_row_limit(spark, plan_of):
    for max_rows, is_broadcast in ((10, True), (9, False)):
        right_df = sizing.broadcast_if_small(spark.range(10), max_rows)
        assert (
            "Broadcast" in plan_of(spark.range(10).join(right_df, "id"))
        ) == is_broadcast


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(workspace.SHARED_FOLDER_SETTING, str(tmp_path))
    materialized_df = workspace.materialize(session.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
