"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses word features (the text view). The other uses only metadata and layout
statistics (the page view). In each round, each pseudo-labels its most confident unlabelled
documents to train the other. Both are then calibrated on held-out labelled documents and combined.

Texts are scanned once to build a feature table. Only bounded samples of it reach the driver.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.joins import union_all
from duebook.llm.logistic import LogisticModel
from duebook.llm.selection import bounded_sample
from duebook.llm.tables import get_consistent_labels
from duebook.llm.words import EncodedWords, chain_hashes, find_run_starts
from duebook.llm.workers import apply_to_text
from duebook.storage.scratch import materialise, working_tables

_WORD_BUCKETS = 64
_METADATA_BUCKETS = 32
_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        ".,",
        " ",
        "\n",
    )
]
# The number of features in each view.
VIEW_DIMENSIONS = {
    "text": _WORD_BUCKETS + 4,
    "page": len(_CHARACTER_CLASSES) + 3 + _METADATA_BUCKETS,
}
_OTHER_VIEW = {"text": "page", "page": "text"}
_FEATURES_TYPE = pa.struct(dict.fromkeys(VIEW_DIMENSIONS, pa.list_(pa.float32())))
# One in this many labelled documents is held out of training for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training the two classifiers.

    Attributes:
        max_labelled: The maximum number of labelled documents to sample.
        rounds: The number of co-training rounds. With 0, no pseudo-labels are used.
        growth: The per-round increase in each view's pseudo-label quota, split by class prior.
        confidence: The minimum predicted probability for a pseudo-label to be used.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    growth: int = 1000
    confidence: float = 0.95


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, per-view `text_score` and `page_score`, and combined `score`.

    Scores are probabilities that `quality` is 1. Null and conflicting `labels` are ignored, and
    duplicates count once. With no labels every score is 0.5. Null texts are treated as empty, long
    ones are not truncated, and null is a category of its own in the `metadata` columns.
    Every row gets a result, whatever its id. Pseudo-label confidence ties go to the smaller id.
    Training examples are deduplicated, so that a large group of duplicates cannot dominate.
    """
    with working_tables(docs.sparkSession) as persist:
        features_df = persist(_build_features(docs, metadata))
        examples_df = persist(
            _deduplicate_examples(
                features_df, persist(get_consistent_labels(labels, "quality"))
            )
        )
        labelled_df = examples_df.filter(F.col("label").isNotNull())
        sample = bounded_sample(
            labelled_df, F.col("doc_id"), training.max_labelled
        ).toArrow()
        sample = sample.sort_by("label")
        is_holdout = np.arange(1, len(sample) + 1) % _CALIBRATION_STRIDE == 0
        seed_examples = sample.filter(pa.array(~is_holdout))
        holdout = sample.filter(pa.array(is_holdout))
        models = co_train(
            seed_examples, examples_df.filter(F.col("label").isNull()), training
        )

        holdout_labels = holdout["label"].to_numpy()
        log_odds = []
        for view, model in models.items():
            raw_log_odds = model.log_odds(_to_feature_matrix(holdout, view))
            models[view] = model.then(
                LogisticModel.fit(raw_log_odds[:, None], holdout_labels)
            )
            log_odds.append(models[view].log_odds(_to_feature_matrix(holdout, view)))
        ensemble = LogisticModel.fit(np.column_stack(log_odds), holdout_labels)
        view_log_odds = F.array(
            *(model.log_odds_column(F.col(view)) for view, model in models.items())
        )
        view_scores = (
            models[view].probability(F.col(view)).alias(f"{view}_score")
            for view in VIEW_DIMENSIONS
        )
        return materialise(
            features_df.select(
                "doc_id",
                ensemble.probability(view_log_odds).alias("score"),
                *view_scores,
            )
        )


def co_train(
    seed_examples: pa.Table, unlabelled_df: DataFrame, training: CoTrainingConfig
) -> dict[str, LogisticModel]:
    """Train one classifier per view on `seed_examples` and the other view's pseudo-labels."""
    models = {
        view: _fit_view_classifier(seed_examples, view) for view in VIEW_DIMENSIONS
    }
    class_priors = np.bincount(seed_examples["label"].to_numpy(), minlength=2) / max(
        len(seed_examples), 1
    )
    for round_number in range(1, training.rounds + 1) if class_priors.all() else ():
        quotas = (
            np.ceil(class_priors * training.growth * round_number).astype(int).tolist()
        )
        pseudo_labelled = union_all(
            _select_confident_examples(
                unlabelled_df, view, model, label, training.confidence
            ).limit(quota)
            for view, model in models.items()
            for label, quota in enumerate(quotas)
        ).toArrow()
        for view in VIEW_DIMENSIONS:
            view_examples = pseudo_labelled.filter(pc.field("pupil") == view).select(
                seed_examples.column_names
            )
            models[view] = _fit_view_classifier(
                pa.concat_tables(
                    [seed_examples, view_examples.cast(seed_examples.schema)]
                ),
                view,
            )
    return models


def _deduplicate_examples(features_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the labels and deduplicate on features and label, keeping the smallest `doc_id`."""
    joined_df = features_df.join(labels, "doc_id", "left")
    return joined_df.groupBy(*VIEW_DIMENSIONS, "label").agg(
        F.min("doc_id").alias("doc_id")
    )


def _select_confident_examples(
    unlabelled_df: DataFrame,
    view: str,
    model: LogisticModel,
    label: int,
    min_confidence: float,
) -> DataFrame:
    """Return rows predicted as `label` with at least `min_confidence`, most confident first."""
    label_log_odds = model.log_odds_column(F.col(view)) * (1 if label else -1)
    return (
        unlabelled_df.withColumns(
            {
                "sureness": label_log_odds,
                "label": F.lit(label),
                "pupil": F.lit(_OTHER_VIEW[view]),
            }
        )
        .filter(
            F.col("sureness") >= float(np.log(min_confidence / (1 - min_confidence)))
        )
        .orderBy(F.desc("sureness"), "doc_id")
    )


def _fit_view_classifier(examples: pa.Table, view: str) -> LogisticModel:
    return LogisticModel.fit(
        _to_feature_matrix(examples, view), examples["label"].to_numpy()
    )


def _to_feature_matrix(examples: pa.Table, view: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(examples[view]), float).reshape(
        len(examples), VIEW_DIMENSIONS[view]
    )


def _build_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_to_bucket(column: str) -> Column:
        return F.pmod(F.hash(F.lit(column), column), F.lit(_METADATA_BUCKETS))

    extracted_df = docs.select(
        "doc_id",
        apply_to_text(docs.sparkSession, _extract_text_features, _FEATURES_TYPE).alias(
            "seen"
        ),
        F.array(*map(hash_to_bucket, metadata)).cast("array<int>").alias("buckets"),
    )
    metadata_multi_hot = F.transform(
        F.sequence(F.lit(0), F.lit(_METADATA_BUCKETS - 1)),
        lambda bucket: F.array_contains("buckets", bucket).cast("float"),
    )
    return extracted_df.select(
        "doc_id", "seen.text", F.concat("seen.page", metadata_multi_hot).alias("page")
    )


def _extract_text_features(texts: pa.Array) -> pa.Array:
    words = EncodedWords.split(pc.utf8_lower(texts))
    word_hashes = np.split(words.hashes(), words.offsets[1:-1])
    text_bytes = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return pa.array(
        list(
            zip(
                map(_extract_word_features, word_hashes),
                map(_extract_layout_features, text_bytes),
            )
        ),
        _FEATURES_TYPE,
    )


def _extract_word_features(words: np.ndarray) -> np.ndarray:
    """Compute hashed bag-of-words and repetition features from a text's word hashes."""
    num_words = max(len(words), 1)
    bucket_counts = np.bincount(
        (words % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
    )
    word_counts = np.diff(find_run_starts(np.sort(words)), append=len(words))
    bigrams = np.sort(chain_hashes(words[:-1], words[1:]))
    repetition_counts = (
        len(words) - len(word_counts),
        word_counts.max(initial=1) - 1,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]),
        np.count_nonzero(words[1:] == words[:-1]),
    )
    return np.sqrt(
        np.append(bucket_counts, repetition_counts) / num_words, dtype=np.float32
    )


def _extract_layout_features(page: bytes) -> np.ndarray:
    """Compute a page's character class ratios, size, maximum line length and compressed size."""
    size = max(len(page), 1)
    histogram = np.bincount(np.frombuffer(page, np.uint8), minlength=256)
    class_ratios = np.sqrt(
        [histogram[char_class].sum() / size for char_class in _CHARACTER_CLASSES]
    )
    max_line_length = max(map(len, page.split(b"\n")))
    log_sizes = np.log1p([size, max_line_length, len(pa.compress(page, "zstd"))])
    return np.append(class_ratios, log_sizes).astype(np.float32)
