"""Test co-training on synthetic cases that require it, and accuracy on held-out documents."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.logistic import LogisticModel
from duebook.llm.quality import (
    VIEW_DIMENSIONS,
    CoTrainingConfig,
    co_train,
    score_quality,
)
from duebook.llm.queries import quality_scores
from duebook.llm.tables import LABELS
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows


def make_training_examples(*rows):
    """Build an Arrow table from tuples of a label and a one-hot feature index for each view."""
    labels, *indices_by_view = zip(*rows)
    views = {
        view: pa.array(list(np.eye(size, dtype=np.float32)[list(indices)]))
        for (view, size), indices in zip(VIEW_DIMENSIONS.items(), indices_by_view)
    }
    return pa.table(
        {"doc_id": range(len(rows)), **views, "label": pa.array(labels, pa.int32())}
    )


def test_co_training_propagates_pseudo_labels_between_views(spark):
    seed_examples = make_training_examples(*[(0, 0, 0), (1, 1, 1)] * 100)
    # Known page features co-occur with unseen text features 2 and 3, which in turn co-occur with
    # unseen page features 2 and 3.
    unlabelled = make_training_examples(
        *[(None, 2, 0), (None, 3, 1), (None, 2, 2), (None, 3, 3)] * 100
    )

    def compute_weight_gap(rounds, view):
        models = co_train(
            seed_examples,
            spark.createDataFrame(unlabelled),
            CoTrainingConfig(rounds=rounds),
        )
        return models[view].weights[3] - models[view].weights[2]

    assert compute_weight_gap(0, "text") == compute_weight_gap(1, "page") == 0
    assert compute_weight_gap(1, "text") > 5
    assert compute_weight_gap(2, "page") > 5


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(7)
    features = rng.normal([5, -3], [2, 0.5], (20_000, 2))
    labels = rng.logistic(size=20_000) < features @ [0.5, 2] + 3

    model = LogisticModel.fit(features, labels)

    assert [*model.weights, model.intercept] == pytest.approx([0.5, 2, 3], rel=0.1)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).where("held_out")
    eval_pdf = scores_df.join(LABELS.read(spark, sample_dir), "doc_id").toPandas()
    assert eval_pdf.groupby("quality").predicted.mean().to_list() == pytest.approx(
        [0, 1], abs=0.15
    )
    assert eval_pdf.score.mean() == pytest.approx(eval_pdf.quality.mean(), abs=0.05)


def make_junk_and_prose():
    rng = Random(7)
    # Each synthetic low-quality document repeats a single word.
    return [
        generate_prose(rng, 80) if n % 2 else f"{generate_prose(rng, 1)} " * 80
        for n in range(300)
    ]


def test_duplicate_documents_do_not_change_scores(spark):
    rows = list(enumerate(make_junk_and_prose()))
    duplicates = [rows[1]] * 300 + [(1000 + n, rows[201][1]) for n in range(300)]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(200)], "doc_id long, quality int"
    )
    config = CoTrainingConfig(max_labelled=150, rounds=1, growth=200)

    def compute_scores(doc_rows):
        scores_df = score_quality(
            make_documents(spark, doc_rows), labels, training=config
        )
        return dict(
            scores_df.where("doc_id < 1000").select("doc_id", "score").collect()
        )

    assert compute_scores(rows + duplicates) == pytest.approx(compute_scores(rows))


@pytest.mark.parametrize("labelled", [0, 200])
def test_scores_all_edge_case_rows(spark, labelled):
    rows = with_edge_case_rows(make_junk_and_prose())
    labels = [
        *((n, n % 2) for n in range(labelled)),
        (5, 0),
        (5, 1),
        (7, None),
        (None, 1),
    ]

    scores = score_quality(
        make_documents(spark, rows),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    ).collect()

    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for row in scores for score in row[1:])
    for row in (row for row in scores if row.doc_id in range(200, 300)):
        assert row.score == pytest.approx(row.doc_id % 2 if labelled else 0.5, abs=0.1)
