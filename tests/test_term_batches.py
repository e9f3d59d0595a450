"""Test that term counting in Arrow batches matches the Spark SQL implementation."""

import pytest
from pyspark.sql import functions as F

from tierwise.config import VocabularySettings
from tierwise.models.vocabulary import Vocabulary
from tierwise.operators.term_counts import compute_term_statistics
from tierwise.runtime.sizing import create_local_dataframe

# Synthetic test data, including the invalid UTF-8 value in CONTENTS.
TEXTS = [
    "go on go on go",
    "a printer, x jam_2 (v1.10)\tPrinter\x00jam",
    "café café é ж жж ｈｅｌｐ ½ go on 𠀀𠀁 😀 go",
    "  go ",
    "x",
    "",
]
CONTENTS = [*(text.encode() for text in TEXTS), b"go\x80on", None]


@pytest.fixture(params=[1, 16])
def documents(spark, request):
    df = create_local_dataframe(
        spark, enumerate(CONTENTS), "row_id long, content binary"
    )
    text = F.col("content").cast("string").alias("text_combined")
    return df.select("row_id", text).repartitionById(
        request.param, F.col("row_id").cast("int")
    )


@pytest.mark.parametrize("min_words, max_words", [(1, 2), (2, 3)])
def test_batched_term_counts_and_weights_match_sql_exactly(
    documents, min_words, max_words
):
    settings = VocabularySettings(
        9, min_doc_freq=1, min_words=min_words, max_words=max_words
    )
    sql_stats_df = compute_term_statistics(documents, len(CONTENTS), settings)
    batch_stats_df = compute_term_statistics(
        documents, len(CONTENTS), settings, in_batches=True
    )
    assert sorted(batch_stats_df.collect()) == sorted(sql_stats_df.collect())

    def collect_features(vocabulary):
        features_df = vocabulary.count_terms(vocabulary.vectorize(documents))
        columns = (
            "row_id",
            "n_words",
            "counts.indices",
            "counts.values",
            "text_features",
        )
        return sorted(features_df.select(*columns).collect())

    for vocabulary in (Vocabulary.fit(documents, settings), Vocabulary((), settings)):
        assert collect_features(vocabulary.in_batches()) == collect_features(vocabulary)
