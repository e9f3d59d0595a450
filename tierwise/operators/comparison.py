"""Pairwise model comparison on shared cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.chains import Chain


def _count_case_patterns(predictions: DataFrame, chain: Chain) -> DataFrame:
    """Count cases by pattern: the models present, their points and which of them agree.

    A case has one row per model. Predicted labels are encoded as the position of the first
    model that predicted them, so pattern cardinality is bounded by the models alone, not by
    the number of cases or classes.
    """
    entry = F.struct(
        "model",
        chain.points().alias("points"),
        F.array(*map(chain.prediction, chain.levels)).alias("labels"),
    )
    cases = predictions.groupBy("case_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    pattern = F.transform(
        "entries",
        lambda x: F.struct(
            x["model"].alias("model"),
            x["points"].alias("points"),
            F.array_position("entries.labels", x["labels"]).alias("answer"),
        ),
    )
    return cases.select(pattern.alias("pattern")).groupBy("pattern").count()


def compare_models(predictions: DataFrame, chain: Chain = Chain()) -> DataFrame:
    """Compute mean scores, wins, ties and matching predictions per model pair on shared cases.

    Model pairs are generated once per pattern rather than once per case.
    """
    later_models = F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    model_pairs = (
        _count_case_patterns(predictions, chain)
        .select("*", F.posexplode_outer("pattern").alias("place", "a"))
        .select("count", "a", F.explode(later_models).alias("b"))
    )
    a = F.col("a")
    b = F.col("b")
    n_cases = F.sum("count")

    def count_cases_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return model_pairs.groupBy(
        a["model"].alias("model_a"), b["model"].alias("model_b")
    ).agg(
        n_cases.alias("n_cases"),
        chain.mean_score(F.sum(a["points"] * F.col("count")), n_cases).alias(
            "accuracy_a"
        ),
        chain.mean_score(F.sum(b["points"] * F.col("count")), n_cases).alias(
            "accuracy_b"
        ),
        count_cases_if(a["points"] > b["points"]).alias("n_a_better"),
        count_cases_if(a["points"] < b["points"]).alias("n_b_better"),
        count_cases_if(a["points"] == b["points"]).alias("n_tied"),
        count_cases_if(a["answer"] == b["answer"]).alias("n_same_chain"),
    )
