"""Tests for reading source tables from different storage layouts."""

from duebook.operators.grace import build_ageing_report
from duebook.sources import ACTIVITY_LOG
from duebook.streaming.accounts import stream_latest_snapshot
from tests.compare import assert_matches_sql


def test_streams_single_file_table(spark, sample_dir):
    latest = stream_latest_snapshot(spark, sample_dir)
    assert_matches_sql(latest, "stream_latest_snapshot", sample_dir)


def test_streams_table_partitioned_by_month(spark, odd_dir, tmp_path):
    activity_log = ACTIVITY_LOG.read(spark, odd_dir)
    activity_log.write.partitionBy("report_date").parquet(
        ACTIVITY_LOG.path(str(tmp_path))
    )
    latest = stream_latest_snapshot(spark, str(tmp_path))
    assert_matches_sql(latest, "stream_latest_snapshot", odd_dir)
