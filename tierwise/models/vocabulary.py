"""The TF-IDF vocabulary: fitted by aggregation, applied row by row without a shuffle."""

import math
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import VocabularySettings
from tierwise.functions.arrays import (
    array_sum,
    literal_array,
    named_vector,
    sparse_entries,
    sparse_vector,
)
from tierwise.functions.strings import evaluate_once
from tierwise.functions.terms import terms_from_tokens, tokenize_words
from tierwise.operators.term_batches import count_known_terms, compute_tfidf
from tierwise.operators.term_counts import ELIGIBLE, compute_term_statistics
from tierwise.runtime import filesystem
from tierwise.runtime.sizing import collect_bounded, create_local_dataframe

SCHEMA = "term string, term_index int, doc_freq bigint, total_count bigint, idf double"


class Term(NamedTuple):
    """A vocabulary term with its feature index and corpus statistics."""

    term: str
    term_index: int
    doc_freq: int
    total_count: int
    idf: float


def _l2_normalize(values: Column) -> Column:
    l2_norm = F.sqrt(array_sum(F.transform(values, lambda value: value * value)))
    return evaluate_once(
        l2_norm, lambda norm: F.transform(values, lambda value: value / norm)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The terms used as features, in index order.

    The size is capped at `settings.max_terms`, which makes a vocabulary safe to broadcast.
    Methods take batch or streaming DataFrames with a `text_combined` column. A `batched`
    vocabulary counts terms in Arrow batches, which needs Python workers but suits large tables.
    """

    entries: tuple[Term, ...]
    settings: VocabularySettings = VocabularySettings()
    batched: bool = False

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: VocabularySettings = VocabularySettings(),
        in_batches: bool = False,
    ) -> "Vocabulary":
        """Select the most frequent terms within the frequency limits and compute smoothed IDF."""
        n_documents = documents.count()
        top_terms = (
            compute_term_statistics(documents, n_documents, settings, in_batches)
            .filter(F.col("status") == ELIGIBLE)
            .orderBy(F.desc("total_count"), "term")
            .limit(settings.max_terms)
            .collect()
        )
        entries = (
            Term(
                row.term,
                index,
                row.doc_freq,
                row.total_count,
                idf=math.log((1 + n_documents) / (1 + row.doc_freq)) + 1,
            )
            for index, row in enumerate(sorted(top_terms, key=lambda row: row.term))
        )
        return cls(tuple(entries), settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        """Load a vocabulary from a folder."""
        if not filesystem.exists(spark, f"{folder}/settings.json"):
            raise FileNotFoundError(
                f"No vocabulary at {folder}; fit and save one first"
            )
        settings = VocabularySettings(
            **filesystem.read_json(spark, f"{folder}/settings.json")
        )
        rows = collect_bounded(
            cls.read_terms(spark, folder), settings.max_terms, "saved terms"
        )
        return cls(tuple(sorted(Term(*row) for row in rows)), settings)

    @staticmethod
    def read_terms(spark: SparkSession, folder: str) -> DataFrame:
        """Read the terms of a saved vocabulary as a DataFrame."""
        return spark.read.schema(SCHEMA).parquet(f"{folder}/terms")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary to a new folder, writing the settings last as a commit marker."""
        self.to_frame(spark).coalesce(1).write.parquet(f"{folder}/terms")
        filesystem.publish_json(spark, f"{folder}/settings.json", asdict(self.settings))

    @property
    def width(self) -> int:
        """The length of the feature vectors. Spark ML needs at least one entry."""
        return max(len(self.entries), 1)

    @property
    def total_count(self) -> int:
        """The total occurrences of all vocabulary terms in the training documents."""
        return sum(entry.total_count for entry in self.entries)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per term."""
        return create_local_dataframe(spark, self.entries, SCHEMA)

    def in_batches(self) -> "Vocabulary":
        """Return a copy that counts terms in Arrow batches, for large tables."""
        return replace(self, batched=True)

    @property
    def _known(self) -> list[str]:
        return [entry.term for entry in self.entries] or [""]

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self._known, "terms", outputCol="counts"
        )

    def count_terms(self, documents: DataFrame) -> DataFrame:
        """Add the total word count, `n_words`, and the sparse `counts` of in-vocabulary terms."""
        if self.batched:
            return count_known_terms(documents, self._known, self.settings)
        tokens = F.col("tokens")
        terms_df = documents.withColumn(
            "tokens", tokenize_words("text_combined")
        ).select(
            *documents.columns,
            F.size(tokens).alias("n_words"),
            terms_from_tokens(tokens, self.settings).alias("terms"),
        )
        return self._counter.transform(terms_df).select(
            *documents.columns, "n_words", F.unwrap_udt("counts").alias("counts")
        )

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Add `text_features`, an L2-normalised sparse TF-IDF vector, ignoring unknown terms."""
        idf = literal_array([entry.idf for entry in self.entries], "double")

        def scale_tf(count: Column) -> Column:
            return 1 + F.log(count) if self.settings.sublinear_tf else count

        def compute_weight(index: Column, count: Column) -> Column:
            return scale_tf(count) * idf[index]

        weights = evaluate_once(
            F.zip_with("counts.indices", "counts.values", compute_weight), _l2_normalize
        )
        if self.batched and self.entries:
            idf_by_term = {entry.term: entry.idf for entry in self.entries}
            counts_df = compute_tfidf(documents, idf_by_term, scale_tf, self.settings)
            weights = F.when(F.col("is_weighed"), F.col("counts.values")).otherwise(
                weights
            )
        else:
            counts_df = self.count_terms(documents)
        vector = sparse_vector(F.col("counts.indices"), weights)
        return counts_df.select(
            *documents.columns, named_vector(vector, "text_features", self.width)
        )

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return TF-IDF in long format: a row with term, term_index and weight per sparse entry."""
        other_columns = [
            column for column in documents.columns if column != "text_combined"
        ]
        entry = F.inline(sparse_entries("text_features")).alias("term_index", "weight")
        return (
            self.vectorize(documents)
            .select(*other_columns, entry)
            .join(F.broadcast(self.to_frame(documents.sparkSession)), "term_index")
            .select(*other_columns, "term", "term_index", "weight")
        )
