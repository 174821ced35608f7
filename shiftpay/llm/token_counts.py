"""Byte-level BPE token counting, with a fast path for single-token words.

Before the job starts, BPE merges are applied to every vocabulary string to find those that encode
to a single token. Tasks count these pre-tokens with a lookup and apply merges only to the rest,
caching the result per distinct pre-token. No shuffle is required.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from shiftpay.llm.batches import decoded, map_texts

# Pre-tokenization pattern used by byte-level BPE tokenizers.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Below the first unassigned code point, all Unicode versions agree on which characters are letters.
_MAYBE_RECENT_UNICODE = re.compile(f"[^\x00-{chr(0x377)}]")
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_LENGTH = 64


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``: the length of the text's encoding, with no special tokens added.

    ``tokenizer_file`` is a byte-level BPE model in the ``tokenizers`` JSON format; executors do not
    need access to it. A special token appearing in a text counts as one token, matching that
    library. Null and empty texts have zero tokens. Duplicate rows, extra columns and empty
    DataFrames follow the package conventions.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    return docs.withColumn("n_tokens", map_texts(counter.count_all, "text", "bigint"))


class TokenCounter:
    """Count tokens for one tokenizer. ``whole_tokens`` holds the verified single-token strings."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merged_length = partial(
            _merged_length, self._tokenizer.model, _byte_alphabet()
        )
        vocab_strings = (
            self._tokenizer.decoder.decode([token])
            for token in config["model"]["vocab"]
        )
        self.whole_tokens = frozenset(
            string for string in vocab_strings if self._merged_length(string) == 1
        )

    def count_all(self, texts: list[bytes]) -> list[int]:
        return [self.count(decoded(text)) for text in texts]

    def count(self, text: str) -> int:
        parts = self._added.split(text)
        get_token_count = self._lengths.__getitem__
        return (
            len(parts)
            - 1
            + sum(sum(map(get_token_count, self._pre_tokens(part))) for part in parts)
        )

    def _pre_tokens(self, text: str) -> Iterable[str]:
        """Pre-tokenize text, falling back to the tokenizer for characters too new for regex engines to agree on."""
        if any(
            unicodedata.category(char) == "Cn"
            for char in set(_MAYBE_RECENT_UNICODE.findall(text))
        ):
            splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return (text[start:stop] for _, (start, stop) in splits)
        return _PRE_TOKEN.findall(text, concurrent=False)

    @cached_property
    def _lengths(self) -> _TokenCountCache:
        return _TokenCountCache(self.whole_tokens, self._merged_length)


class _TokenCountCache(dict):
    """Bounded cache of token counts per pre-token, seeded with the single-token strings."""

    def __init__(
        self, whole_tokens: frozenset[str], merged_length: Callable[[str], int]
    ) -> None:
        self._whole_tokens = whole_tokens
        self._merged_length = merged_length
        self._start_over()

    def __missing__(self, pre_token: str) -> int:
        token_count = self._merged_length(pre_token)
        if len(self) >= len(self._whole_tokens) + _MAX_CACHE_ENTRIES:
            self._start_over()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = token_count
        return token_count

    def _start_over(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self._whole_tokens, 1))


def _merged_length(model: BPE, alphabet: str, pre_token: str) -> int:
    """Return the number of tokens in a pre-token after applying BPE merges."""
    return len(model.tokenize(pre_token.encode().decode("latin-1").translate(alphabet)))


def _byte_alphabet() -> str:
    """Build the byte-to-character table: visible bytes map to themselves, the rest to U+0100 onward."""
    replacement_chars = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(replacement_chars)
        for char in map(chr, range(256))
    )


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        model.get("dropout"),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
