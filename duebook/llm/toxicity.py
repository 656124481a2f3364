"""Score toxicity using the likelihood ratio of a toxic and a non-toxic language model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.kneser_ney import KneserNeyPair
from duebook.llm.logistic import LogisticModel
from duebook.llm.tables import get_consistent_labels
from duebook.llm.workers import apply_to_text
from duebook.operators.running import with_preceding_aggregates
from duebook.storage.scratch import working_tables

# Mixture weight of the toxic model, interpolated with the non-toxic one because toxic text is mostly
# ordinary words. Only words that are hundreds of times more likely in toxic text affect the score.
TOXIC_PRIOR = 0.002

# Every Nth labelled document is excluded from the n-gram counts and used for calibration.
_CALIBRATION_STRIDE = 5
# Broadcast the labels up to this row count; above it, use a shuffle join.
_BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and a calibrator mapping their likelihood ratio to a probability."""

    language_models: KneserNeyPair
    calibration: LogisticModel

    @classmethod
    def learn(
        cls, docs: DataFrame, labels: DataFrame, *, max_entries: int = 500_000
    ) -> ToxicityModel:
        """Train on the full text of every document that has a `toxic` value in `labels`.

        Null and conflicting labels are ignored, and repeated labels are deduplicated. Rows sharing
        an ID all contribute to the n-gram counts, but only the most toxic is used for calibration.
        If a class has fewer than five documents, calibration also uses the training documents.
        With no toxic documents, every score is 0. `max_entries` limits the model size.
        """
        with working_tables(docs.sparkSession) as persist:
            split_labels = persist(
                _with_calibration_split(get_consistent_labels(labels, "toxic"))
            )
            label_lookup = (
                F.broadcast(split_labels)
                if split_labels.count() <= _BROADCAST_LABELS
                else split_labels
            )
            labelled_docs = docs.select("doc_id", "text").join(label_lookup, "doc_id")
            models = KneserNeyPair.learn(
                labelled_docs.filter(~F.col("spare")), max_entries
            )
            if split_labels.filter("spare").select("label").distinct().count() == 2:
                labelled_docs = labelled_docs.filter("spare")
            calibration_df = persist(
                labelled_docs.select("doc_id", "label", _log_ratio(docs, models))
                .groupBy("doc_id", "label")
                .agg(F.max(_scaled_log_ratio()).alias("evidence"))
            )
            if calibration_df.filter("label = 1").isEmpty():
                return cls(models, LogisticModel(np.zeros(1), -np.inf))
            return cls(models, LogisticModel.fit_table(calibration_df, "evidence", 0.1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, mean per-word `log_ratio` and a 0-1 `score` per row, without a shuffle.

    The score depends only on the text, which is not truncated. Text that is null or has no words
    gets a log ratio of 0 and the corresponding score. Every row is scored regardless of its ID.
    """
    log_ratios = docs.select("doc_id", _log_ratio(docs, model.language_models))
    return log_ratios.withColumn(
        "score", model.calibration.probability(F.array(_scaled_log_ratio()))
    )


def _with_calibration_split(labels: DataFrame) -> DataFrame:
    """Flag a stratified calibration sample: every Nth document per class, ordered by ID hash."""
    id_hash = F.xxhash64("doc_id")
    ranked = with_preceding_aggregates(
        labels,
        per=["label"],
        order=[id_hash],
        block=F.shiftright(id_hash, 56),
        sums={"before": F.lit(1)},
    )
    is_calibration = (F.col("before") + 1) % _CALIBRATION_STRIDE == 0
    return ranked.select("doc_id", "label", is_calibration.alias("spare"))


def _log_ratio(docs: DataFrame, models: KneserNeyPair) -> Column:
    log_ratio_fn = partial(_mean_log_ratios, models)
    return apply_to_text(docs.sparkSession, log_ratio_fn, pa.float64()).alias(
        "log_ratio"
    )


def _mean_log_ratios(models: KneserNeyPair, texts: pa.Array) -> pa.Array:
    words, (non_toxic_probs, toxic_probs) = models.probabilities(texts)
    mixture_probs = TOXIC_PRIOR * toxic_probs + (1 - TOXIC_PRIOR) * non_toxic_probs
    return pa.array(
        words.totals(np.log(mixture_probs / non_toxic_probs))
        / np.maximum(words.counts, 1)
    )


def _scaled_log_ratio() -> Column:
    """Scale the log ratio with asinh: linear in the non-toxic range and logarithmic beyond it."""
    return F.asinh(F.col("log_ratio") / TOXIC_PRIOR)
