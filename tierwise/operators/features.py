"""Reports on the input features of each cascade level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import LEVELS
from tierwise.functions.chains import Chain
from tierwise.functions.labels import one_hot, explode_levels
from tierwise.functions.terms import terms
from tierwise.models.vocabulary import Vocabulary
from tierwise.operators.labels import count_rows_per_class, class_sizes
from tierwise.operators.ranking import top_n_per_key
from tierwise.operators.term_counts import find_frequent_terms

# Round mean weights before ranking so that floating-point summation order cannot break ties.
RANK_DECIMALS = 9


def one_hot_encode_parents(
    predictions: DataFrame, tickets: DataFrame, chain: Chain = Chain()
) -> DataFrame:
    """One-hot encode the true and predicted parent labels, returning two rows per prediction.

    The classes are taken from the training tickets.
    """
    sizes_by_level = class_sizes(tickets, chain.levels[:-1])
    encodings = (
        F.struct(
            F.lit(origin).alias("origin"),
            *(
                one_hot(get_label(level), list(sizes)).alias(f"{level}_block")
                for level, sizes in sizes_by_level.items()
            ),
        )
        for origin, get_label in (
            ("true", chain.truth),
            ("predicted", chain.prediction),
        )
    )
    return predictions.select("case_id", "model", F.inline(F.array(*encodings)))


def get_top_terms_per_class(
    corpus: DataFrame, vocabulary: Vocabulary, top_n: int = 10
) -> DataFrame:
    """Return the top terms per level and class, ranked by mean weight over all rows in the class."""
    label = explode_levels(lambda level: {"label": F.col(level)})
    mean_weights = (
        vocabulary.weights(corpus.select(*LEVELS, "text_combined"))
        .select("term", "weight", label)
        .groupBy("level", "label", "term")
        .agg(F.sum("weight").alias("weight"))
        .join(count_rows_per_class(corpus), ["level", "label"])
        .withColumn("mean_weight", F.col("weight") / F.col("n_rows"))
    )
    order_by = [F.round("mean_weight", RANK_DECIMALS).desc(), "term"]
    return top_n_per_key(
        mean_weights, ["level", "label"], order_by, top_n, "term_rank"
    ).select("level", "label", "term", "term_rank", "mean_weight")


def find_emerging_terms(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return frequent out-of-vocabulary terms in prepared messages, with approximate counts."""
    known_terms = F.broadcast(vocabulary.to_frame(messages.sparkSession))
    term = F.explode(terms("text_combined", vocabulary.settings))
    return find_frequent_terms(
        messages.select(term.alias("term")).join(known_terms, "term", "left_anti")
    )
