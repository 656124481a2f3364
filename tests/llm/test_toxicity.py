"""Test the Kneser-Ney toxicity model's counts, calibration and accuracy on held-out documents."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import toxicity
from duebook.llm.logistic import LogisticModel
from duebook.llm.queries import toxicity_scores
from duebook.llm.toxicity import ToxicityModel, score_toxicity
from tests.compare import to_multiset
from tests.llm.corpora import (
    make_documents,
    replace_words,
    generate_prose,
    with_edge_case_rows,
    write_corpus,
)

# Synthetic insults: one stem with many suffixes.
INSULTS = [
    f"grobz{first}{second}" for first in "abcdefghijkl" for second in "abcdefghijkl"
]


def make_labelled_texts(count):
    rng = Random(5)
    texts = [generate_prose(rng, rng.randint(30, 200)) for _ in range(count)]
    return [
        (replace_words(rng, t, 4, INSULTS), 1) if n % 4 else (t, 0)
        for n, t in enumerate(texts)
    ]


def extract_bigrams(text):
    words = text.lower().replace(".", " ").split()
    return list(zip([None, *words], words))


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    texts, true_labels = zip(*make_labelled_texts(600))
    rows = with_edge_case_rows(texts)
    held_out_ids = {
        n for n in range(len(texts)) if zlib.crc32(str(n).encode()) % 4 == 2
    }
    # Flip the held-out labels so that leaking them into training would fail the test.
    labels = [
        (n, None, toxic ^ (n in held_out_ids)) for n, toxic in enumerate(true_labels)
    ]
    labels += [labels[0], (1, None, 1 - labels[1][2]), (2, None, None), (None, None, 1)]

    scores = toxicity_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    ).collect()

    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out_rows = [row for row in scores if row.doc_id in held_out_ids]
    assert all(row.held_out for row in held_out_rows)
    assert (
        sum(abs(row.score - true_labels[row.doc_id]) for row in held_out_rows)
        / len(held_out_rows)
        < 0.03
    )
    assert not any(row.predicted for row in scores if (row.doc_id or 0) >= len(texts))


def test_scores_are_zero_without_toxic_labels(spark):
    docs_df = make_documents(spark, [(1, "ka ko"), (2, None)])
    model = ToxicityModel.learn(
        docs_df, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    )
    assert set(
        to_multiset(score_toxicity(docs_df, model).select("doc_id", "score"))
    ) == {(1, 0), (2, 0)}


@pytest.mark.parametrize("broadcast_labels", [0, 10**6])
def test_every_labelled_document_is_used_for_training_or_calibration(
    spark, monkeypatch, broadcast_labels
):
    monkeypatch.setattr(toxicity, "_BROADCAST_LABELS", broadcast_labels)
    # Synthetic single-word documents, a quarter of which are toxic.
    labelled_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 4 = 0, 'grobzaa', 'ka') AS text",
        "INT(id % 4 = 0) AS toxic",
    )

    model = ToxicityModel.learn(labelled_df.drop("toxic"), labelled_df.drop("text"))

    entries = model.language_models.entries.to_pandas()
    bigrams = entries[entries.level == entries.level.max()]
    assert (bigrams.count_0.sum(), bigrams.count_1.sum()) == (36_000, 12_000)
    scores = sorted(
        score_toxicity(
            make_documents(spark, [(0, "ka"), (1, "grobzaa")]), model
        ).collect()
    )
    features = np.arcsinh([[row.log_ratio / toxicity.TOXIC_PRIOR] for row in scores])
    calibration_labels = np.repeat([0, 1], [9_000, 3_000])
    expected = LogisticModel.fit(features[calibration_labels], calibration_labels, 0.1)
    assert model.calibration.log_odds(features) == pytest.approx(
        expected.log_odds(features)
    )
