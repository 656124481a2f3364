"""Split text batches into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split on ASCII whitespace. Null texts produce no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.not_equal(parts.values, "")
        word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
        return cls.of(
            parts.values.filter(is_word), word_offsets[parts.offsets.to_numpy()]
        )

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Encode a flattened array of words with per-text offsets."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.large_string()),
            encoded.indices.to_numpy(),
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return hash_words(self.vocabulary)[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.text_numbers, values, len(self.counts)).astype(
            np.float64
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across machines."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive pair hashes."""
    mixed = first * _GOLDEN_RATIO_64
    return (mixed ^ (mixed >> np.uint64(29))) + second


def iter_slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts, each exceeding `SLICE_BYTES` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func`, which returns one value per text, to each slice and concatenate the results."""
    results = [func(texts[bounds]) for bounds in iter_slice_bounds(texts)]
    return pa.concat_arrays(results) if results else func(texts)
