"""Test the models for holdout-month accuracy, data leakage, and scoring with a saved model."""

import numpy as np
import pandas as pd
import pytest

from duebook import ReportPeriod
from duebook.models.segments import SHARE_COLUMNS
from duebook.plans import predictions
from tests.books import FEBRUARY, MARCH, month_end, read_book, make_snapshot, write_book
from tests.compare import assert_matches_sql, index_by_contract, fetch_sql_rows


def area_under_roc(scored):
    """Return the ROC AUC: the probability that a positive example scores above a negative one."""
    scored_pdf = pd.DataFrame(row.asDict() for row in scored.values()).dropna()
    is_positive = scored_pdf.actual == 1
    return (
        scored_pdf.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def values_by_contract(scored, column):
    return {contract: row[column] for contract, row in scored.items()}


def copy_book_as_of(data_dir, as_of_date, output_dir):
    """Copy the dataset, excluding snapshots and transactions with a report date after `as_of_date`."""
    tables = read_book(data_dir)
    for name in ("activity_log", "daily_transactions"):
        tables[name] = [row for row in tables[name] if row["report_date"] <= as_of_date]
    return write_book(output_dir, **tables)


def test_delinquency_model_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    scored = index_by_contract(
        predictions.delinquency_risk_model(spark, sample_dir, str(tmp_path))
    )
    assert area_under_roc(scored) > 0.65

    model_dir = str(tmp_path / "models" / "delinquency_risk")
    rescored_df = predictions.delinquency_watchlist(
        spark, sample_dir, ReportPeriod(FEBRUARY), model_dir
    )
    assert values_by_contract(
        index_by_contract(rescored_df), "probability"
    ) == values_by_contract(scored, "probability")


def test_delinquency_model_has_correct_labels_and_no_leakage(spark, odd_dir, tmp_path):
    buckets = {
        tuple(row[:2]): row.bucket for row in fetch_sql_rows("monthly_arrears", odd_dir)
    }
    label_by_bucket = {"unknown": None, "current": 0, "1-5": 0, "paid_off": 0}

    scored = index_by_contract(predictions.delinquency_risk_model(spark, odd_dir))
    point_in_time_df = predictions.delinquency_risk_model(
        spark, copy_book_as_of(odd_dir, FEBRUARY, tmp_path)
    )

    assert values_by_contract(scored, "actual") == {
        contract: label_by_bucket.get(buckets.get((contract, MARCH), "unknown"), 1)
        for (contract, month), bucket in buckets.items()
        if month == FEBRUARY and bucket in ("current", "1-5")
    }
    assert values_by_contract(
        index_by_contract(point_in_time_df), "probability"
    ) == values_by_contract(scored, "probability")


def test_watchlist_computes_balance_at_risk_for_contracts_in_good_standing(
    spark, odd_dir
):
    watchlist = index_by_contract(predictions.delinquency_watchlist(spark, odd_dir))

    assert values_by_contract(watchlist, "outstanding") == {
        row.contract_number: row.outstanding
        for row in fetch_sql_rows("monthly_arrears", odd_dir)
        if row.report_date == MARCH and row.bucket in ("current", "1-5")
    }
    assert (
        len(set(values_by_contract(watchlist, "probability").values()))
        > len(watchlist) / 2
    )
    for row in watchlist.values():
        if row.outstanding is None:
            assert row.balance_at_risk is None
        else:
            expected_at_risk = row.probability * float(row.outstanding)
            assert float(row.balance_at_risk) == pytest.approx(
                expected_at_risk, abs=0.0051
            )


def test_model_is_not_saved_without_labelled_data(spark, tmp_path, caplog):
    data_dir = write_book(tmp_path / "in", activity_log=[make_snapshot(1, FEBRUARY)])

    scored_df = predictions.delinquency_risk_model(
        spark, data_dir, str(tmp_path / "out")
    )

    assert scored_df.collect() == [(1, None, 0.5)]
    assert "no model is saved" in caplog.text
    assert not (tmp_path / "out").exists()


def test_grace_payment_model_meets_auc_threshold(spark, sample_dir):
    assert (
        area_under_roc(
            index_by_contract(predictions.grace_payment_model(spark, sample_dir))
        )
        > 0.75
    )


def test_grace_payment_model_has_correct_labels_and_no_leakage(
    spark, odd_dir, tmp_path
):
    receipts = fetch_sql_rows("receipts", odd_dir)
    paid_in_grace = {
        row.contract_number
        for row in receipts
        if 0 < (row.payment_day - MARCH).days <= 5
    }
    tables = read_book(odd_dir)
    tables["daily_transactions"] = [
        row
        for row in tables["daily_transactions"]
        if row["report_date"] <= MARCH
        or month_end(row["payment_date"] or MARCH) <= MARCH
    ]

    scored = index_by_contract(predictions.grace_payment_model(spark, odd_dir))
    point_in_time_df = predictions.grace_payment_model(
        spark, write_book(tmp_path, **tables)
    )

    assert values_by_contract(scored, "actual") == {
        row.contract_number: int(row.contract_number in paid_in_grace)
        for row in fetch_sql_rows("open_accounts", odd_dir)
        if row.report_date == MARCH and row.days_overdue
    }
    assert values_by_contract(
        index_by_contract(point_in_time_df), "probability"
    ) == values_by_contract(scored, "probability")


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    scored_pdf = predictions.collection_forecast_model(spark, sample_dir).toPandas()
    assert scored_pdf.predicted_periods.between(0, 3).all()
    squared_error = (scored_pdf.actual_periods - scored_pdf.predicted_periods) ** 2
    assert squared_error.mean() < scored_pdf.actual_periods.var(ddof=0)


def test_forecast_has_correct_labels_and_no_leakage(spark, odd_dir, tmp_path):
    march_repayments = [
        row for row in fetch_sql_rows("repayments", odd_dir) if row.report_date == MARCH
    ]

    scored = index_by_contract(predictions.collection_forecast_model(spark, odd_dir))
    point_in_time_df = predictions.collection_forecast_model(
        spark, copy_book_as_of(odd_dir, FEBRUARY, tmp_path)
    )

    for contract, scored_row in scored.items():
        amount_paid = sum(
            row.amount or 0
            for row in march_repayments
            if row.contract_number == contract
        )
        periods_paid = float(amount_paid / scored_row.monthly_payment)
        assert scored_row.actual_periods == pytest.approx(np.clip(periods_paid, 0, 3))
    assert values_by_contract(
        index_by_contract(point_in_time_df), "predicted_periods"
    ) == values_by_contract(scored, "predicted_periods")


def test_segments_are_compact_and_profiles_are_saved(spark, sample_dir, tmp_path):
    contracts_pdf = predictions.payer_segments(
        spark, sample_dir, str(tmp_path)
    ).toPandas()

    shares = contracts_pdf[list(SHARE_COLUMNS)]
    centroids = shares.groupby(contracts_pdf.segment).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == contracts_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[contracts_pdf.index, contracts_pdf.segment].mean()
        < shares.var(ddof=0).sum() / 2
    )
    profiles_pdf = pd.read_parquet(tmp_path / "models" / "payer_segments").sort_values(
        "segment"
    )
    assert list(profiles_pdf.contracts) == list(np.bincount(contracts_pdf.segment))
    assert profiles_pdf[list(SHARE_COLUMNS)].to_numpy() == pytest.approx(
        centroids.to_numpy()
    )


def test_segment_features_match_sql_on_edge_case_data(spark, odd_dir):
    features_df = predictions.payer_segments(spark, odd_dir).drop("segment")
    assert_matches_sql(features_df, "payer_habits", odd_dir)
