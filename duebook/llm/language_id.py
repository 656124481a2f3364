"""Language identification using rank-order character n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or a language in rank order. The out-of-place
distance between a document and a language sums the rank differences of the document's n-grams.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.words import find_run_starts
from duebook.llm.workers import apply_to_text, map_text_slices

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Below this score, few of a document's n-grams appear in the nearest language's profile.
MIN_SCORE = 0.2

_MAX_LANGUAGES = 1000
# An n-gram of up to three code points is packed into one integer, with this many bits for each.
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """The top `size` n-grams per language, most frequent first, with languages sorted by name."""

    ngrams: dict[str, list[int]]
    size: int
    document_size: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        size: int = LANGUAGE_PROFILE_SIZE,
        document_size: int = DOCUMENT_PROFILE_SIZE,
    ) -> LanguageProfiles:
        """Build a profile per `lang` from the full `text` of each row, skipping nulls.

        Frequency ties are broken by n-gram length and then by code point.
        """
        labelled_df = docs.select("lang", "text").dropna()
        frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
        ranked_df = (
            map_text_slices(
                labelled_df,
                _count_ngrams_by_language,
                "lang string, ngram long, count long",
            )
            .groupBy("lang", "ngram")
            .agg(F.sum("count").alias("count"))
            .withColumn("rank", F.row_number().over(frequency_window))
            .filter(F.col("rank") <= size)
        )
        sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "ngram"))).ngram
        profiles = (
            ranked_df.groupBy("lang")
            .agg(sorted_ngrams)
            .orderBy("lang")
            .take(_MAX_LANGUAGES + 1)
        )
        if len(profiles) > _MAX_LANGUAGES:
            raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
        return cls(dict(profiles), size, document_size)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.nearest(text or "") for text in texts.to_pylist()], _PREDICTION_TYPE
        )

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.ngrams:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.document_size]]
        vocabulary, ranks = self._ranks
        indices = np.searchsorted(vocabulary, profile) % len(vocabulary)
        out_of_place = np.minimum(
            np.abs(ranks[:, indices] - np.arange(len(profile))), self.size
        )
        distances = np.where(
            vocabulary[indices] == profile, out_of_place, self.size
        ).sum(axis=1)
        best_index = distances.argmin()
        return list(self.ngrams)[best_index], float(
            1 - distances[best_index] / (len(profile) * self.size)
        )

    @cached_property
    def _ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted n-gram vocabulary and its ranks per language; out of range where missing."""
        vocabulary = np.unique(np.concatenate(list(self.ngrams.values())))
        ranks = np.full(
            (len(self.ngrams), len(vocabulary)),
            self.size + self.document_size,
            np.int32,
        )
        for language_ranks, profile in zip(ranks, self.ngrams.values()):
            language_ranks[np.searchsorted(vocabulary, profile)] = np.arange(
                len(profile)
            )
        return vocabulary, ranks


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred` and `score` (0 to 1), in one pass without a shuffle.

    Predictions use only the text, without truncation. If it is null or has no letters, or if
    `profiles` is empty, the result is `und` with score 0. Ties between languages are broken
    alphabetically. Every row gets a result, even if its id is null or duplicated.
    """
    predictions_df = docs.select(
        "doc_id", _predict_language(docs, profiles).alias("guess")
    )
    return predictions_df.select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to rows whose language is identified with a score of at least `min_score`.

    If `profiles` is empty there is nothing to match against, so all rows with a letter are kept.
    """
    if not profiles.ngrams:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, profiles)
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct character 1-, 2- and 3-grams of the words, and their counts.

    Words are lowercased runs of letters, padded with a boundary marker at both ends.
    """
    letters = _build_letter_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    ]
    letters, is_letter = letters.astype(np.int64), letters != _WORD_BOUNDARY
    bigrams = letters[:-1] << _CODE_POINT_BITS | letters[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | letters[2:]
    ngrams = np.concatenate(
        [
            letters[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
    ngrams.sort()
    run_starts = find_run_starts(ngrams)
    return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))


@cache
def _build_letter_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _WORD_BOUNDARY for c in characters),
        np.int32,
    )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> pa.RecordBatch:
    count_batches = []
    for lang in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
        columns = {
            "lang": pa.repeat(lang, len(ngrams)),
            "ngram": ngrams,
            "count": counts,
        }
        count_batches.append(pa.record_batch(columns))
    return pa.concat_batches(count_batches)


def _predict_language(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    return apply_to_text(docs.sparkSession, profiles, _PREDICTION_TYPE)
