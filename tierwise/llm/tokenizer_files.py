"""Load `tokenizers` and `sentencepiece` files as encoders for individual pre-tokens."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierwise.errors import InvalidInputError

# Each backend result takes about 1 KB, so encode in batches to limit memory use.
ENCODE_BATCH_SIZE = 1000

# If a tokenizer merges across spaces, encoding these separately differs from encoding the full text.
PROBE_PRE_TOKENS = re.findall(
    r" *[^ ]+", "It's one of the  best: 12 345 cafés, isn't it ? In the U.S. of A"
)


class _TokenizersBackend:
    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def has_word_borders(self) -> bool:
        return self._tokenizer.pre_tokenizer is not None


class _SentencePieceBackend:
    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def highest_id(self) -> int:
        return self._model.vocab_size() - 1

    def has_word_borders(self) -> bool:
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        return not any("▁" in piece.lstrip("▁") for piece in pieces)


BACKENDS_BY_SUFFIX = {".json": _TokenizersBackend, ".model": _SentencePieceBackend}


@lru_cache(maxsize=1)
def _load_backend(
    suffix: str, content: bytes
) -> _TokenizersBackend | _SentencePieceBackend:
    return BACKENDS_BY_SUFFIX[suffix](content)


@dataclass(frozen=True)
class SerializedTokenizer:
    """A tokenizer serialized as bytes, so executors do not need access to its file.

    For tokenizers that mark the start of a text, `lead_in` is a dummy word prepended to
    non-initial pre-tokens so that they are encoded as they would be mid-text.
    """

    suffix: str
    content: bytes
    lead_in: str

    def id_type(self) -> np.dtype:
        """Return the smallest dtype that can hold every token id."""
        return np.min_scalar_type(_load_backend(self.suffix, self.content).highest_id())

    def encode(
        self, pre_tokens: Sequence[str], is_mid_text: Sequence[bool] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each pre-token and the concatenated token ids.

        `is_mid_text` flags the pre-tokens that do not start their text. By default, these are the
        ones with a leading space.
        """
        backend = _load_backend(self.suffix, self.content)
        if is_mid_text is None:
            is_mid_text = [text.startswith(" ") for text in pre_tokens]
        n_prefix_tokens = len(backend.encode([self.lead_in])[0])
        inputs = [
            self.lead_in + text if mid_text else text
            for text, mid_text in zip(pre_tokens, is_mid_text)
        ]
        batches = (
            inputs[i : i + ENCODE_BATCH_SIZE]
            for i in range(0, len(inputs), ENCODE_BATCH_SIZE)
        )
        encoded = chain.from_iterable(map(backend.encode, batches))
        ids = [
            token_ids[n_prefix_tokens:] if mid_text else token_ids
            for token_ids, mid_text in zip(encoded, is_mid_text)
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return lengths, np.fromiter(chain.from_iterable(ids), np.uint32)


def read_tokenizer(path: str) -> SerializedTokenizer:
    """Load a `.json` or `.model` tokenizer. Raises `InvalidInputError` if its tokens span words."""
    suffix = Path(path).suffix
    if suffix not in BACKENDS_BY_SUFFIX:
        raise InvalidInputError(
            f"The tokenizer {path} is no {' or '.join(BACKENDS_BY_SUFFIX)} file"
        )
    content = Path(path).read_bytes()
    backend = _load_backend(suffix, content)
    if backend.has_word_borders():
        (expected_ids,) = backend.encode(["".join(PROBE_PRE_TOKENS)])
        for lead_in in ("", "a"):
            tokenizer = SerializedTokenizer(suffix, content, lead_in)
            if tokenizer.encode(PROBE_PRE_TOKENS)[1].tolist() == expected_ids:
                return tokenizer
    raise InvalidInputError(f"The tokenizer {path} does not split texts at spaces")
