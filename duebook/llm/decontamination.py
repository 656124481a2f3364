"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenised into words: runs of ASCII letters, digits and any non-ASCII characters, with
A-Z lower-cased. The automaton indexes every word n-gram of every benchmark item and scans each
normalised text in a single pass.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.joins import union_all
from duebook.llm.selection import document_key, anti_join
from duebook.llm.workers import apply_to_text
from duebook.storage.scratch import materialise

NGRAM_WORDS = 10
# Approximate total n-gram size per automaton. Each byte uses up to 50 bytes of worker memory.
MAX_AUTOMATON_BYTES = 4 << 20

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_word", "end_word"], pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark_items: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched words), `item_ids` and `spans` for each row.

    `benchmark_items` has `item_id` and `text` columns; a question and its answer may be two rows
    with the same id. An item shorter than `ngram_words` forms a single n-gram, and an item with no
    words forms none. `item_ids` are distinct, sorted strings; an item with a null id still matches
    but is not listed. `spans` are the ranges of matched words, given both as code point offsets in
    the original text and as word offsets, with exclusive ends.

    Null and empty texts have no words, long texts are not truncated, and every row gets a result
    regardless of its id. Documents are not shuffled unless the n-grams exceed
    `max_automaton_bytes`. In that case the n-grams are sharded across several automata, each of
    which needs its own pass, and the results are joined.
    """
    scan_columns = _build_scan_columns(
        benchmark_items, ngram_words, max_automaton_bytes
    )
    key = document_key().alias("key")
    results = docs.select("doc_id", key, next(scan_columns).alias("found"))
    for scan in scan_columns:
        shard_matches = (
            docs.select(key, scan.alias("more"))
            .filter("size(more.spans) > 0")
            .distinct()
        )
        results = results.join(materialise(shard_matches), "key", "left").select(
            "doc_id",
            "key",
            _merge_scan_results(F.col("found"), F.col("more")).alias("found"),
        )
    n_hit = F.aggregate(
        "found.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return results.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), "found.item_ids", "found.spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_items: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    scan_columns = _build_scan_columns(
        benchmark_items, ngram_words, max_automaton_bytes
    )
    is_clean = F.size(next(scan_columns).spans) == 0
    key = document_key().alias("key")
    if matched_keys := [
        materialise(docs.filter(F.size(scan.spans) > 0).select(key))
        for scan in scan_columns
    ]:
        docs = anti_join(docs, document_key(), union_all(matched_keys))
    return docs.filter(is_clean)


def _build_scan_columns(
    benchmark_items: DataFrame, ngram_words: int, max_automaton_bytes: int
) -> Iterator[Column]:
    """Yield one column per automaton (at least one) with its matches in the `text` column."""
    if ngram_words < 1:
        raise ValueError("a window must have at least one word")
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN.pattern), 0).alias(
        "words"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_words + 1, F.lit(1))
    )
    ngram_array = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start, ngram_words))
    )
    ngrams = (
        benchmark_items.select(F.col("item_id").cast("string"), words)
        .select(F.explode(F.array_distinct(ngram_array)).alias("window"), "item_id")
        .filter(F.col("window") != "")
        .distinct()
    )
    total_bytes = ngrams.agg(
        F.sum(F.octet_length(F.concat_ws(" ", *ngrams.columns)))
    ).first()[0]
    num_shards = -(-(total_bytes or 1) // max_automaton_bytes)
    for shard_id in range(num_shards):
        shard = ngrams.filter(
            F.pmod(F.xxhash64(*ngrams.columns), F.lit(num_shards)) == shard_id
        )
        scanner = _NgramScanner([tuple(row) for row in shard.collect()])
        yield apply_to_text(benchmark_items.sparkSession, scanner, _SCAN_RESULT_TYPE)


def _merge_scan_results(left: Column, right: Column) -> Column:
    """Merge two automata's results for the same text; `right` is null if it had no matches."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        extended = extended.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        is_contiguous = span.first_word <= last.end_word
        return F.when(is_contiguous, merged_spans).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(left.spans, right.spans))
    merged = left.withField(
        "spans", F.aggregate(spans, F.slice(spans, 1, 0), merge_span)
    )
    merged = merged.withField(
        "item_ids", F.sort_array(F.array_union(left.item_ids, right.item_ids))
    )
    return F.when(right.isNull(), left).otherwise(merged)


class _NgramScanner:
    """Scans UTF-8 bytes for n-grams. Patterns are padded with spaces so only whole words match."""

    def __init__(self, ngrams: list[tuple[str, str | None]]) -> None:
        self._windows = ngrams

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array([self._scan(text) for text in encoded], _SCAN_RESULT_TYPE)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for ngram, item_id in self._windows:
            pattern = f" {ngram} ".encode().decode("latin-1")
            if pattern not in automaton:
                automaton.add_word(pattern, (ngram.count(" ") + 1, []))
            if item_id is not None:
                automaton.get(pattern)[1].append(item_id)
        automaton.make_automaton()
        return automaton

    def _scan(self, text: bytes) -> tuple[int, list[tuple[int, ...]], list[str]]:
        words = text.translate(_NORMALISATION_TABLE).split()
        normalised = f" {b' '.join(words).decode('latin-1')} "
        word_ranges: list[tuple[int, int]] = []
        item_ids: set[str] = set()
        prev_position = end_word = 0
        for position, (length, ids) in (
            self._automaton.iter(normalised) if self._windows else ()
        ):
            end_word += normalised.count(" ", prev_position, position)
            prev_position = position
            first_word = end_word - length
            while word_ranges and word_ranges[-1][1] >= first_word:
                first_word = min(first_word, word_ranges.pop()[0])
            word_ranges.append((first_word, end_word))
            item_ids.update(ids)
        offsets = (
            [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
            if word_ranges
            else []
        )
        spans = [
            (offsets[first][0], offsets[end - 1][1], first, end)
            for first, end in word_ranges
        ]
        return len(words), spans, sorted(item_ids)
