"""Detection of likely mislabelled training rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import Settings
from tierwise.functions.chains import Chain
from tierwise.models.cascade import Cascade
from tierwise.models.ticket_model import fit_model
from tierwise.operators.label_quality import find_contradicted_labels
from tierwise.operators.split import assign_stratified_folds
from tierwise.plans.training import predict_labelled
from tierwise.runtime.workspace import ScratchSpace
from tierwise.sinks.results import write_table
from tierwise.sources.checks import require_usable


def find_suspect_labels(
    corpus: DataFrame,
    cascade: Cascade,
    output_dir: str,
    n_folds: int = 3,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run `find_contradicted_labels`, then overwrite and return `<output_dir>/suspect_labels`.

    Predictions are out-of-fold, so the cascade that scores a row cannot have memorized its label.
    Folds run sequentially, so only one has cached examples at a time.
    """
    with ScratchSpace(corpus.sparkSession) as scratch:
        with_folds = scratch.table(
            assign_stratified_folds(corpus, n_folds, settings.split.seed)
        )
        require_usable(with_folds, ("text_combined", *cascade.levels), "The corpus")

        def predict_fold(fold: int) -> DataFrame:
            in_fold = F.col("fold") == fold
            model = fit_model(with_folds.filter(~in_fold), cascade, settings)
            holdout = with_folds.filter(in_fold).select(
                "row_id", "text_combined", *cascade.levels
            )
            return scratch.table(predict_labelled(model, holdout).drop("text_combined"))

        predictions = reduce(DataFrame.union, map(predict_fold, range(n_folds)))
        suspect_labels = find_contradicted_labels(
            predictions, Chain(cascade.levels, cascade.missing)
        )
        return write_table(suspect_labels, output_dir, "suspect_labels")
