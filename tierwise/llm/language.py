"""Language identification by cross-parsing entropy.

Each language has a labelled reference text, stored as a suffix automaton. A document is greedily
parsed into the longest phrases that occur in the reference text. Parsing against the document's
own language yields fewer, longer phrases.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.arrays import list_array, struct_array, flatten_texts
from tierwise.llm.frames import sliced_text_udf, with_struct_fields
from tierwise.llm.suffix_automaton import CrossParser, automaton_edges, split_into_lanes
from tierwise.operators.ranking import top_n_per_key
from tierwise.runtime.shipping import ship_library
from tierwise.runtime.sizing import collect_bounded, create_local_dataframe

UNDETERMINED = "und"
LETTER = r"\p{L}"
SHORTLIST_MARGIN = 64


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_texts`, but lowercase and collapse runs of ASCII non-letters to one space."""
    data, offsets = flatten_texts(pc.utf8_lower(texts))
    is_separator = (data < 0x80) & (data - np.uint8(ord("a")) >= 26)
    is_redundant = np.append(is_separator & np.roll(is_separator, 1), False)
    is_redundant[offsets] = False
    redundant_indices = np.flatnonzero(is_redundant)
    cleaned = np.where(is_separator, np.uint8(0x20), data)
    return cleaned[~is_redundant[:-1]], offsets - np.searchsorted(
        redundant_indices, offsets
    )


@dataclass(frozen=True)
class LanguageModel:
    """Reference text length and suffix automaton edges for each language, sorted by name."""

    languages: list[str]
    specimen_bytes: np.ndarray
    edges: list[np.ndarray]

    @cached_property
    def parsers(self) -> list[CrossParser]:
        """The automata as transition tables, built once per worker."""
        return [CrossParser(edges) for edges in self.edges]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language (`lang_pred`) and `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        if self.languages:
            lanes = split_into_lanes(*normalise(texts.filter(has_letter)))
            n_phrases = np.stack(
                [parser.count_phrases(*lanes) for parser in self.parsers], axis=1
            )
            # Encoding a phrase costs an offset into the reference text plus one length byte. This
            # corrects for the longer matches that a longer reference text produces by chance.
            bits_per_phrase = np.log2(self.specimen_bytes) + 8
            costs = n_phrases * bits_per_phrase / bits_per_phrase.max()
            mask = has_letter.to_numpy(zero_copy_only=False)
            labels[mask] = np.array(self.languages, object)[costs.argmin(axis=1)]
            score[mask] = 1 / np.exp2(costs.min(axis=1)[:, None] - costs).sum(axis=1)
        return struct_array(lang_pred=pa.array(labels, pa.string()), score=score)


def _build_automaton(passages: pa.Table) -> pa.Table:
    reference, _ = normalise(
        pa.array([" ".join(passages.sort_by("rank")["text"].to_pylist())])
    )
    edges = automaton_edges(reference.tobytes()).ravel()
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "specimen_bytes": [len(reference)],
            "edges": list_array(edges, np.array([0, len(edges)])),
        }
    )


def _sample_passages(
    labelled: DataFrame, max_passages: int, passage_chars: int
) -> DataFrame:
    """Sample the distinct passages with the lowest hashes in each language, with their `rank`.

    Hashes are uniformly distributed, so a language's passage count gives a hash cutoff for
    pre-filtering. Only a small multiple of the sample size is shuffled and ranked, regardless of
    how common the language is.
    """
    n_positions = F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text"), n_positions).cast("int") + 1
    passages = labelled.select(
        F.col("lang").cast("string"),
        F.substring("text", start, passage_chars).alias("text"),
    ).filter(F.isnotnull("lang") & F.col("text").rlike(LETTER))

    counts = passages.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("n_passages")
    )
    count_rows = collect_bounded(counts, max_passages, "languages")
    sample_size = max_passages // max(len(count_rows), 1)
    text_hash = F.xxhash64("text")
    candidates = passages.join(
        F.broadcast(
            create_local_dataframe(labelled.sparkSession, count_rows, counts.schema)
        ),
        "lang",
    ).filter(
        (text_hash / 2.0**64 + 0.5) * F.col("n_passages")
        <= 2 * sample_size + SHORTLIST_MARGIN
    )
    return top_n_per_key(
        candidates.distinct(), ["lang"], [text_hash, "text"], sample_size, "rank"
    )


def fit_languages(
    labelled: DataFrame, max_passages: int = 1024, passage_chars: int = 256
) -> LanguageModel:
    """Fit a language identification model on rows with `text` and `lang` columns.

    Reference texts are built from a sample of at most `max_passages` distinct passages in total,
    split evenly across languages. More than `max_passages` languages raises an error. Each passage
    is `passage_chars` characters from a pseudorandom position in a document. This bounds the model
    size: a worker needs about 200 bytes per sampled Latin character. Rows with a null label or no
    letters are ignored.
    """
    ship_library(labelled.sparkSession)
    sample = _sample_passages(labelled, max_passages, passage_chars)
    schema = "lang string, specimen_bytes long, edges array<int>"
    automata_df = sample.groupBy("lang").applyInArrow(_build_automaton, schema)
    automata = automata_df.toArrow().sort_by("lang")
    return LanguageModel(
        automata["lang"].to_pylist(),
        automata["specimen_bytes"].to_numpy(),
        [edges.values.to_numpy().reshape(-1, 3) for edges in automata["edges"]],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language with the lowest parsing cost for each row's full text.

    `score` is that language's share of the total weight, where each additional phrase halves a
    language's weight. Ties are broken by language name. The result is 'und' with a score of 0 if
    the text is null or has no letters, or if the model has no languages.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = sliced_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    return with_struct_fields(docs, predict_udf("text"))
