"""Count tokens using tiktoken, Hugging Face Tokenizers or SentencePiece vocabulary files."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from formulint.llm.batches import text_or_empty

TokenCounter = Callable[[str], int]

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long whitespace runs overflow the regex engine when matched with SPLIT_PATTERN. This captures
# the part of such a run that would form a single pre-token, so it can be encoded separately.
_LONG_WHITESPACE_RUN = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{100000,})(?![\S\x1c-\x1f])"
)


class Tokenizer(NamedTuple):
    """A serialized vocabulary and its loader function, versioned by content hash."""

    version: str
    vocabulary: bytes
    load: Callable[[bytes], TokenCounter]

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Read a ``.tiktoken``, ``.json`` or ``.model`` file. Only the driver needs the file."""
        path = Path(path)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{path} must end in one of {', '.join(_LOADERS)}")
        vocabulary = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(vocabulary).hexdigest()[:12]}"
        return cls(version, vocabulary, _LOADERS[path.suffix])

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text, treating special tokens as ordinary text."""
        _, vocabulary, load = self

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = load(vocabulary)
            for texts in batches:
                yield pa.array([counter(text.as_py()) for text in texts], pa.int64())

        return count_tokens(text_or_empty(text))


def _load_tiktoken(vocabulary: bytes) -> TokenCounter:
    pairs = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

    def build_encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding_kwargs = {"mergeable_ranks": ranks, "special_tokens": {}}
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, **encoding_kwargs
        ).encode_ordinary

    encode = build_encoder(SPLIT_PATTERN)

    def count_tokens(text: str) -> int:
        parts = _LONG_WHITESPACE_RUN.split(text) if len(text) > 100_000 else [text]
        num_whitespace_tokens = sum(
            len(build_encoder(r"\s+")(run)) for run in parts[1::2]
        )
        return num_whitespace_tokens + sum(len(encode(part)) for part in parts[0::2])

    return count_tokens


def _load_json(vocabulary: bytes) -> TokenCounter:
    """Load a Hugging Face tokenizer with truncation and padding disabled.

    The file may specify a model input length, which must not affect token counts.
    """
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(vocabulary: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_json,
    ".model": _load_sentencepiece,
}
