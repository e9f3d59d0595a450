"""Term counting for large tables using Arrow batches, with the same results as Spark SQL.

The SQL implementation allocates a string for every n-gram occurrence. This one dictionary-encodes
each batch's tokens, builds n-grams from the token IDs, and materializes only the distinct terms.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.config import VocabularySettings
from tierwise.functions.strings import null_to_empty
from tierwise.functions.terms import tokenize_words
from tierwise.runtime.shipping import ship_library

# Documents with a term count above this limit fall back to TF-IDF weighting in Spark SQL.
MAX_DAMPED_COUNT = 256

_VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"
_SEPARATORS_TO_SPACES = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))


class _TermOccurrences(NamedTuple):
    """Dictionary-encoded occurrences: row indices (`rows`) and indices into `terms` (`places`)."""

    rows: np.ndarray
    places: np.ndarray
    terms: pa.Array


def _normalize_text() -> Column:
    """Prepare text for byte-level tokenization. Non-ASCII text is pre-tokenized in Spark SQL."""
    text = null_to_empty("text_combined")
    is_ascii = (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)
    return (
        F.when(is_ascii, text)
        .otherwise(F.array_join(tokenize_words(text), " "))
        .alias("plain_text")
    )


def _tokenize(texts: pa.Array) -> _TermOccurrences:
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, normalized], 0, texts.offset
    )
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    rows = pc.list_parent_indices(tokens).to_numpy()
    token_ids = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 1
    mask = is_word[token_ids]
    terms = encoded.dictionary.filter(is_word).cast(pa.string())
    return _TermOccurrences(
        rows[mask], (np.cumsum(is_word) - 1)[token_ids[mask]], terms
    )


def _generate_ngrams(
    unigrams: _TermOccurrences, settings: VocabularySettings
) -> Iterator[_TermOccurrences]:
    """Yield n-grams of each configured length by extending (n-1)-grams with the next token."""
    ngrams = unigrams
    ends = np.arange(len(unigrams.rows))
    n_words = len(unigrams.terms)
    has_next = np.diff(unigrams.rows, append=-1) == 0
    for length in range(1, settings.max_words + 1):
        if length > 1:
            can_extend = has_next[ends]
            ends = ends[can_extend] + 1
            pair_keys = (
                ngrams.places[can_extend].astype(np.int64) * n_words
                + unigrams.places[ends]
            )
            encoded = pa.array(pair_keys).dictionary_encode()
            prefix_ids, suffix_ids = np.divmod(encoded.dictionary.to_numpy(), n_words)
            parts = ngrams.terms.take(prefix_ids), unigrams.terms.take(suffix_ids)
            terms = pc.binary_join_element_wise(*parts, " ")
            ngrams = _TermOccurrences(
                unigrams.rows[ends], encoded.indices.to_numpy(), terms
            )
        if length >= settings.min_words:
            yield ngrams


def count_all_terms(documents: DataFrame, settings: VocabularySettings) -> DataFrame:
    """Compute `doc_freq` and `total_count` for each `term` in `text_combined`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, term_ids, terms in _generate_ngrams(
                _tokenize(batch["plain_text"]), settings
            ):
                keys = np.sort(rows * len(terms) + term_ids)
                doc_freq = np.bincount(
                    keys[np.diff(keys, prepend=-1) != 0] % len(terms)
                )
                yield pa.record_batch(
                    {"term": terms, "docs": doc_freq, "all": np.bincount(term_ids)}
                )

    ship_library(documents.sparkSession)
    partial_counts = documents.select(_normalize_text()).mapInArrow(
        count_batches, "term string, docs long, all long"
    )
    totals = F.sum("docs").alias("doc_freq"), F.sum("all").alias("total_count")
    return partial_counts.groupBy("term").agg(*totals)


def _count_vocabulary_terms(
    unigrams: _TermOccurrences, vocabulary: pa.Array, settings: VocabularySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary term counts in COO format: (row indices, term indices, counts)."""
    matched_keys = []
    for rows, term_ids, terms in _generate_ngrams(unigrams, settings):
        indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
        matched_keys.append((rows * len(vocabulary) + indices)[indices >= 0])
    keys, counts = np.unique(np.concatenate(matched_keys), return_counts=True)
    rows = keys // len(vocabulary)
    return rows, keys - rows * len(vocabulary), counts


def _build_sparse_vectors(
    n_rows: int, rows: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    fields = indices.astype(np.int32), values.astype(np.float64)
    list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
    return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])


def _with_columns(
    documents: DataFrame, batch_fn: Callable, columns_ddl: str
) -> DataFrame:
    ship_library(documents.sparkSession)
    schema = StructType([*documents.schema, *StructType.fromDDL(columns_ddl)])
    return documents.select("*", _normalize_text()).mapInArrow(batch_fn, schema)


def count_known_terms(
    documents: DataFrame, vocabulary_terms: Sequence[str], settings: VocabularySettings
) -> DataFrame:
    """Add the total word count `n_words` and a sparse `counts` vector of vocabulary terms."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(vocabulary_terms, pa.string())
        for batch in batches:
            unigrams = _tokenize(batch["plain_text"])
            n_words = np.bincount(unigrams.rows, minlength=len(batch)).astype(np.int32)
            counts = _build_sparse_vectors(
                len(batch), *_count_vocabulary_terms(unigrams, vocabulary, settings)
            )
            yield (
                batch.drop_columns("plain_text")
                .append_column("n_words", pa.array(n_words))
                .append_column("counts", counts)
            )

    return _with_columns(
        documents, count_batches, f"n_words int, counts {_VECTOR_TYPE}"
    )


def compute_tfidf(
    documents: DataFrame,
    idf: Mapping[str, float],
    scale_tf: Callable[[Column], Column],
    settings: VocabularySettings,
) -> DataFrame:
    """Add a sparse `counts` vector: L2-normalized TF-IDF if `is_weighed`, raw counts otherwise.

    Scaled TF values are precomputed in Spark because NumPy's logarithm can differ in the last bit.
    """
    tf_lookup_expr = F.transform(
        F.sequence(F.lit(1), F.lit(MAX_DAMPED_COUNT)), scale_tf
    )
    tf_lookup = np.array(
        documents.sparkSession.range(0, 1, 1, 1).select(tf_lookup_expr).first()[0],
        float,
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(list(idf), pa.string())
        idf_values = np.array(list(idf.values()))
        for batch in batches:
            rows, indices, counts = _count_vocabulary_terms(
                _tokenize(batch["plain_text"]), vocabulary, settings
            )
            weights = tf_lookup.take(counts - 1, mode="clip") * idf_values.take(indices)
            weights /= np.sqrt(np.bincount(rows, weights * weights)).take(rows)
            is_weighted = (
                np.bincount(rows[counts > len(tf_lookup)], minlength=len(batch)) == 0
            )
            values = np.where(is_weighted.take(rows), weights, counts)
            yield (
                batch.drop_columns("plain_text")
                .append_column("is_weighed", pa.array(is_weighted))
                .append_column(
                    "counts", _build_sparse_vectors(len(batch), rows, indices, values)
                )
            )

    return _with_columns(
        documents, vectorize_batches, f"is_weighed boolean, counts {_VECTOR_TYPE}"
    )
