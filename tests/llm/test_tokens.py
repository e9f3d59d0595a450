"""Tests that compare token counts against the reference tokenizers."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.support import assert_rows_equal
from tierwise.errors import InvalidInputError
from tierwise.llm import queries, tokens
from tierwise.llm.tokens import build_broadcast_encoder, count_tokens

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u2009",
    "\u3000",
    "\u0301",
    "'s",
]
TEXT_FRAGMENTS += [
    "the",
    "The",
    "é",
    "à",
    "Σ",
    "12",
    ".",
    "…",
    "日",
    "한",
    "🙂",
    "\x1c",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["▁", "<s>"]


def tokenizer_file(name):
    return str(Path(queries.tokenizer_path()).with_name(name))


def encode(path, texts):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_counts(rows):
    encodings = encode(queries.tokenizer_path(), [text for _, text in rows])
    return [
        (doc_id, len((text or "").encode()), len(token_ids), len(token_ids) > 2048)
        for (doc_id, text), token_ids in zip(rows, encodings)
    ]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_ids_are_correct_across_cache_tiers_and_evictions(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "FREQUENT_SLOTS", 16)
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 512)
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)
    ]
    path = tokenizer_file(name)
    encoder = build_broadcast_encoder(
        documents(spark, enumerate(texts)), path, with_ids=True
    ).value
    assert encoder.frequent.keys.all()
    expected = encode(path, texts)
    for _ in ("cold", "warm"):
        counts, ids = encoder.encode(pa.array(texts))
        assert counts.tolist() == list(map(len, expected))
        assert ids.tolist() == [
            token_id for token_ids in expected for token_id in token_ids
        ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a " * 2048),
        (3, "one"),
        (20, "a " * 2049),
    ]
    docs = documents(spark, rows).withColumnRenamed("key", "n_tokens")
    counts_df = count_tokens(docs, queries.tokenizer_path())
    assert_rows_equal(
        counts_df["doc_id", "n_bytes", "n_tokens", "over_limit"], expected_counts(rows)
    )
    assert count_tokens(documents(spark, []), queries.tokenizer_path()).collect() == []


def test_supports_tokenizers_that_add_prefix_space(spark, small_dir, tmp_path):
    prefix_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    prefix_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    texts = [
        *EDGE_CASE_TEXTS,
        " the the ",
        "the the",
        " ",
        *load_sample_texts(small_dir).values(),
    ]
    for path in (
        tokenizer_file("piece_bpe_32k.model"),
        str(tmp_path / "prefixing.json"),
    ):
        counts_df = count_tokens(documents(spark, enumerate(texts)), path)
        assert_rows_equal(
            counts_df["doc_id", "n_tokens"],
            list(enumerate(map(len, encode(path, texts)))),
        )


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(InvalidInputError, match="is no .json or .model file"):
        count_tokens(documents(spark, []), "vocabulary.txt")


def test_rejects_tokenizer_without_pre_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer(Tokenizer.from_file(queries.tokenizer_path()).model)
    tokenizer.save(str(tmp_path / "whole.json"))
    with pytest.raises(InvalidInputError, match="does not split"):
        count_tokens(documents(spark, []), str(tmp_path / "whole.json"))


def test_sample_data_counts_match_reference_tokenizer(spark, small_dir):
    expected = expected_counts(list(load_sample_texts(small_dir).items()))
    assert_rows_equal(queries.token_counts(spark, small_dir), expected)
