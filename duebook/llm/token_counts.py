"""Count BPE tokens as initial symbols minus merges, without materialising the tokens."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.vocabulary import (
    PreTokenReducer,
    PreTokenizer,
    read_tokenizer_definition,
)
from duebook.llm.words import EncodedWords
from duebook.llm.workers import apply_to_text


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` per row, in one pass without a shuffle.

    Counts match the `tokenizers` library without added BOS or EOS tokens. Null or empty text has
    zero tokens, long text is not truncated, and every row is counted regardless of its ID.
    """
    counter = _TokenCounter(read_tokenizer_definition(tokenizer_path))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        apply_to_text(docs.sparkSession, counter, pa.int64()).alias("n_tokens"),
    )


def count_merges(
    initial_symbols: Sequence[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    Symbols are stored in a linked list and candidate pairs in a heap, so this is O(n log n).
    Heap entries invalidated by a merge are deleted lazily: they are skipped when popped.
    """
    # Circular linked list with an empty sentinel symbol that never merges.
    symbols = [*initial_symbols, ""]
    prev_idx = list(range(-1, len(initial_symbols)))
    next_idx = [*range(1, len(symbols)), 0]
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(initial_symbols))
        if pair in ranks
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], ""
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        num_merges += 1
        for pair_start in (prev_idx[left], left):
            if (
                rank := ranks.get((symbols[pair_start], symbols[next_idx[pair_start]]))
            ) is not None:
                heappush(heap, (rank, pair_start))
    return num_merges


class _TokenCounter:
    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._fold(texts)

    @cached_property
    def _fold(self) -> PreTokenReducer:
        pre_tokenizer = PreTokenizer(self._definition)
        model = json.loads(self._definition)["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}

        def count_bpe_tokens(pre_token: str) -> int:
            if pre_token in pre_tokenizer.special_ids:
                return 1
            raw_symbols = [*pre_token[:-1], pre_token[-1] + word_suffix]
            symbols = [symbol for symbol in raw_symbols if symbol in vocab]
            return len(symbols) - count_merges(symbols, ranks)

        def sum_counts(words: EncodedWords, counts: pa.Array) -> pa.Array:
            return pa.array(
                words.totals(counts.to_numpy()[words.codes]).astype(np.int64)
            )

        return PreTokenReducer(pre_tokenizer, count_bpe_tokens, pa.int64(), sum_counts)
