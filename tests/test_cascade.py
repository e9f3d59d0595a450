"""Tests for fitting, applying and persisting classifier cascades."""

import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tierwise.config import MISSING
from tierwise.errors import NotFittedError
from tierwise.functions.arrays import dense_values, named_vector, sparse_vector
from tierwise.models.cascade import Cascade, FittedCascade
from tierwise.models.classifiers import SparkMLClassifier
from tierwise.models.examples import build_level_examples
from tierwise.models.logistic import Logistic
from tierwise.models.ticket_model import TicketModel, fit_model
from tierwise.runtime.sizing import create_local_dataframe
from tierwise.runtime.workspace import SHARED_FOLDER_SETTING


def make_labelled_vectors(spark, rows):
    df = create_local_dataframe(
        spark, rows, "x array<double>, y2 string, y3 string, y4 string"
    )
    vector = sparse_vector(F.array(F.lit(0)), F.col("x"))
    return df.select("*", named_vector(vector, "text_features", 1))


def test_level_examples_use_labelled_rows_and_true_parent_labels(spark):
    rows = [
        ([0.1], "a", "p", "u"),
        ([0.2], "b", MISSING, "v"),
        ([0.3], "b", "q", MISSING),
    ]
    rows += [([0.4], "a", "q", "v")]
    _, middle, leaf = build_level_examples(make_labelled_vectors(spark, rows))
    assert (middle.classes, middle.n_rows, middle.n_features) == (("p", "q"), 3, 3)
    examples_df = leaf.rows.select(
        dense_values(F.col("features"), leaf.n_features), "label", "weight"
    )
    assert_rows_equal(
        [(*features, *rest) for features, *rest in examples_df.collect()],
        [
            (0.1, 1, 0, 1, 0, 0, 1.5),
            (0.2, 0, 1, 0, 0, 1, 0.75),
            (0.4, 1, 0, 0, 1, 1, 0.75),
        ],
    )


def test_child_prediction_depends_on_supplied_parent_label(spark):
    rows = [([1.0], "a", "p", MISSING)] * 18 + [([0.0], "b", "q", MISSING)] * 18
    rows += [([1.0], "b", "q", MISSING)] * 6
    vectors_df = make_labelled_vectors(spark, rows)
    fitted = Cascade.of(Logistic()).fit(vectors_df)
    misclassified_df = vectors_df.filter("x[0] = 1 AND y2 = 'b'").limit(1)
    assert_rows_equal(
        fitted.predict(misclassified_df).select("y2_pred", "y3_pred"), [("a", "p")]
    )
    teacher_forced_df = fitted.predict(misclassified_df, parent_suffix="")
    assert_rows_equal(teacher_forced_df.select("y2_pred", "y3_pred"), [("a", "q")])


def test_supports_constant_and_non_probabilistic_levels(spark, tmp_path, caplog):
    rows = [([1.0], "a", "only", MISSING), ([-1.0], "b", MISSING, MISSING)] * 2
    vectors_df = make_labelled_vectors(spark, rows)
    cascade = Cascade(
        [SparkMLClassifier(LinearSVC(maxIter=3), "svm"), Logistic(), Logistic()]
    )
    cascade.fit(vectors_df).save(spark, str(tmp_path))
    loaded = FittedCascade.load(spark, str(tmp_path))

    assert loaded.name == "svm+logistic_regression+logistic_regression"
    assert_rows_equal(
        loaded.predict(vectors_df).drop(*vectors_df.columns).distinct(),
        [(root, None, "only", 1.0, MISSING, 1.0) for root in "ab"],
    )
    assert "y3 has too little to learn from: 2 rows, 1 classes" in caplog.text
    assert "y4 has too little to learn from: 0 rows, 0 classes" in caplog.text


def test_unweighted_two_level_cascade_with_custom_missing_token(spark, tmp_path):
    rows = [("red apple", "fruit", "?")] * 8 + [("red apple", "toy", "?")] * 4
    rows += [("red apple", "?", "?"), ("toy car", "toy", "?")] * 20
    documents_df = create_local_dataframe(
        spark, rows, "text_combined string, kind string, sort string"
    )
    cascade = Cascade.of(
        Logistic(c=1e4, weighting="none"), ["kind", "sort"], missing="?"
    )
    fit_model(documents_df, cascade).save(spark, str(tmp_path))
    loaded = TicketModel.load(spark, str(tmp_path))
    assert [level.weighting for level in loaded.cascade.levels] == ["none", "none"]
    prediction = loaded.predict(documents_df).first()
    assert prediction[3:] == ("fruit", pytest.approx(2 / 3, abs=0.02), "?", 1.0)


def test_fit_cleans_up_temporary_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    rows = [("red apple", "fruit"), ("toy car", "toy")] * 4
    documents_df = create_local_dataframe(
        session, rows, "text_combined string, kind string"
    )
    fit_model(documents_df, Cascade.of(Logistic(), ["kind"]))
    assert (tmp_path / "tierwise").exists() and not list(tmp_path.rglob("*.parquet"))


def test_cascade_requires_one_classifier_per_level():
    with pytest.raises(ValueError, match="3 levels"):
        Cascade([Logistic(), Logistic()])


def test_unfitted_cascade_raises_on_predict_and_save(spark, tmp_path):
    cascade = Cascade.of(Logistic())
    with pytest.raises(NotFittedError):
        cascade.predict(spark.range(1))
    with pytest.raises(NotFittedError):
        cascade.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No cascade"):
        FittedCascade.load(spark, str(tmp_path))
