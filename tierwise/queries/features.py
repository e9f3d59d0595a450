"""Queries for term statistics, vocabulary fitting and feature extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.terms import count_term_occurrences, terms
from tierwise.models.vocabulary import Vocabulary
from tierwise.operators import features, term_counts
from tierwise.operators.corpus import deduplicate_messages, prepare_messages
from tierwise.queries import inputs
from tierwise.runtime.sizing import repartition_if_small
from tierwise.runtime.workspace import materialize, new_output_path
from tierwise.sources.tables import read_table


def _save_vocabulary(spark: SparkSession, data_dir: str) -> str:
    path = new_output_path(spark, "vocabulary")
    Vocabulary.fit(inputs.corpus(spark, data_dir)).save(spark, path)
    return path


def _load_message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = deduplicate_messages(read_table(spark, data_dir, "new_messages"))
    return prepare_messages(messages).select("message_id", "text_combined")


def summary_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each ticket summary, with accents stripped."""
    emails = repartition_if_small(read_table(spark, data_dir, "interactions"), "row_id")
    return emails.select(
        "row_id", F.inline(count_term_occurrences(terms(F.lower("ticket_summary"))))
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus term's frequencies and whether it meets the document frequency limits."""
    corpus = inputs.corpus(spark, data_dir)
    return term_counts.compute_term_statistics(corpus, corpus.count())


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the 2,000-term vocabulary, then return the saved terms and IDF values."""
    return Vocabulary.read_terms(spark, _save_vocabulary(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized TF-IDF weight of each vocabulary term in each training document."""
    documents = materialize(
        inputs.corpus(spark, data_dir).select("row_id", "text_combined")
    )
    return Vocabulary.fit(documents).weights(documents)


def vectorize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for deduplicated new messages using the saved vocabulary."""
    vocabulary = Vocabulary.load(spark, _save_vocabulary(spark, data_dir))
    return vocabulary.weights(_load_message_texts(spark, data_dir))


def parent_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each case's true and predicted parent labels as features for lower levels."""
    predictions = read_table(spark, data_dir, "label_chains")
    return features.one_hot_encode_parents(predictions, inputs.tickets(spark, data_dir))


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms in each class."""
    corpus = materialize(inputs.corpus(spark, data_dir))
    return features.get_top_terms_per_class(corpus, Vocabulary.fit(corpus))


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket, text and term counts per root class and overall."""
    return term_counts.profile_corpus(inputs.corpus(spark, data_dir))


def approx_emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent out-of-vocabulary terms in new messages, an early sign of new topics."""
    vocabulary = Vocabulary.fit(inputs.corpus(spark, data_dir))
    return features.find_emerging_terms(
        _load_message_texts(spark, data_dir), vocabulary
    )
