"""Loading and pre-tokenization for BPE tokenizers in the `tokenizers` library format."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from duebook.llm.words import EncodedWords

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Size limit, including keys and values, for each of a worker's word and pre-token caches.
_REMEMBERED_BYTES = 12 << 20
# Printable Latin characters. None are combining characters, so each is normalised independently.
_LATIN_CHARACTERS = "".join(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x250)]))


def read_tokenizer_definition(tokenizer_path: str | None = None) -> str:
    """Read and validate a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text(encoding="utf-8")
    model = json.loads(definition)["model"]
    unsupported_options = "dropout unk_token byte_fallback continuing_subword_prefix ignore_merges".split()
    if model.get("type") != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"{path} must be a byte-pair model without {', '.join(unsupported_options)}"
        )
    return definition


class PreTokenizer:
    """Splits texts into pre-tokens, the spans within which BPE merges apply.

    Each special token is a separate pre-token, matching the `tokenizers` default.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len)[::-1])) or r"\b\B"
        )
        self._cut_at_special = re.compile(f"({special_pattern})").split
        self._needs_library = f"[^{re.escape(_LATIN_CHARACTERS)}]|{special_pattern}"
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_spaces = self._by_library("a \t\n\v\f\rb") == ["a", "b"]
        self._latin = _LatinFastPath.of(tokenizer) if self._drops_spaces else None

    def words(self, texts: pa.Array) -> EncodedWords:
        """Split into independently tokenizable words, or whole texts if whitespace matters."""
        if self._drops_spaces:
            return EncodedWords.split(texts)
        return EncodedWords.of(texts.fill_null(""), np.arange(len(texts) + 1))

    def pre_tokens(self, words: pa.Array) -> EncodedWords:
        """Split each of `words` into pre-tokens."""
        if self._latin is None or not len(words):
            pre_token_lists = pa.array(
                map(self._by_library, words.to_pylist()), pa.list_(pa.string())
            )
            return EncodedWords.of(
                pre_token_lists.values, pre_token_lists.offsets.to_numpy()
            )
        needs_fallback = pc.match_substring_regex(words, self._needs_library)
        fallback_values = [
            " ".join(self._by_library(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        space_delimited = pc.replace_with_mask(
            self._latin(words), needs_fallback, pa.array(fallback_values, pa.string())
        )
        return EncodedWords.split(space_delimited)

    def _by_library(self, text: str) -> list[str]:
        pre_tokens = []
        for part in self._cut_at_special(text):
            if part in self.special_ids:
                pre_tokens.append(part)
            else:
                pre_tokens += (
                    pre_token for pre_token, _ in self._cut(self._normalise(part))
                )
        return pre_tokens


class PreTokenReducer:
    """Reduces cached per-pre-token values to one value per text.

    Args:
        map_fn: Computes the value of one pre-token, with Arrow type `kind`.
        reduce_fn: Computes one value per text of an `EncodedWords` from its vocabulary's values.
    """

    def __init__(
        self,
        pre_tokenizer: PreTokenizer,
        map_fn: Callable[[str], object],
        kind: pa.DataType,
        reduce_fn: Callable[[EncodedWords, pa.Array], pa.Array],
    ) -> None:
        def compute_word_values(words: pa.Array) -> pa.Array:
            pre_tokens = pre_tokenizer.pre_tokens(words)
            return reduce_fn(pre_tokens, pre_token_cache(pre_tokens.vocabulary))

        pre_token_cache = _BoundedCache(
            lambda misses: pa.array(map(map_fn, _to_string_list(misses)), kind), kind
        )
        self._vocabulary = pre_tokenizer
        self._combine = reduce_fn
        self._of_words = _BoundedCache(compute_word_values, kind)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._vocabulary.words(texts)
        return self._combine(words, self._of_words(words.vocabulary))


class _BoundedCache:
    """Memoises a function over distinct texts. When full, evicts all but the latest batch."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], kind: pa.DataType
    ) -> None:
        self._compute = compute
        self._texts = pa.array([], pa.large_string())
        self._values = pa.array([], kind)

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Build the hash table on the input, the smaller side, and probe it with the cached texts.
        input_indices = pc.index_in(self._texts, texts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(texts), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = texts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._texts) + np.arange(len(misses))
        self._texts = pa.concat_arrays([self._texts, misses])
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        values = self._values.take(cache_indices)
        if self._texts.nbytes + self._values.nbytes > _REMEMBERED_BYTES:
            self._texts, self._values = texts, values
        return values


@dataclass(frozen=True)
class _LatinFastPath:
    """Batched pre-tokenization of short Latin words, several times faster than `tokenizers`."""

    normalised: dict[int, str]
    pattern: regex.Pattern

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _LatinFastPath | None:
        """Build the fast path for a normalise, regex match, byte-level pipeline; otherwise None."""
        match json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers"):
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                tokenizer.normalizer and not regex.compile(pattern).groups
            ):
                normalised = {
                    ord(char): tokenizer.normalizer.normalize_str(char)
                    for char in _LATIN_CHARACTERS
                }
                return cls(normalised, regex.compile(f"\n|{pattern}"))
        return None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return each word's pre-tokens as a space-delimited string."""
        lines = "\n".join(_to_string_list(words)).translate(self.normalised)
        space_delimited = " ".join(self.pattern.findall(lines)).encode()
        symbols, _ = codecs.charmap_decode(
            space_delimited, "strict", _build_byte_alphabet(keep=" \n")
        )
        return pc.split_pattern(pa.array([symbols]), "\n").values


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _build_byte_alphabet(keep: str) -> str:
    """Map each byte to itself if visible in Latin-1 or in `keep`, else to a symbol from U+0100 up."""
    code_points = count(0x100)
    characters = list(map(chr, range(256)))
    symbols = [
        c if c.isprintable() and c != " " else chr(next(code_points))
        for c in characters
    ]
    return "".join(
        char if char in keep else symbol for char, symbol in zip(characters, symbols)
    )
