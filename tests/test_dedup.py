"""Test that appends deduplicate rows and keep task size bounded regardless of batch size."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from duebook.functions import spread
from duebook.session import temporary_settings
from duebook.storage import tables
from duebook.storage.batches import BATCH_ID_COLUMN, AppendTable
from duebook.streaming import dedup
from tests.compare import to_multiset


def make_input_rows(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "id % 7 AS day", "id % 2 AS month")


def make_append_table(df, table_dir):
    return AppendTable(
        df.sparkSession, str(table_dir), df.schema, ["month"], sort_by=["day"]
    )


def test_plan_has_one_sort_after_one_shuffle_and_no_aggregate(spark, tmp_path, capsys):
    input_df = make_input_rows(spark, 100)
    with patch.object(tables, "write_table", lambda df, *args: df.explain()):
        dedup.append_unseen(make_append_table(input_df, tmp_path), input_df, 0)

    plan = capsys.readouterr().out
    assert "Aggregate" not in plan
    assert plan.count("Sort [") == plan.count("Exchange") == 1
    assert plan.index("Sort [") < plan.index("Exchange")


def test_task_size_is_bounded_for_initial_and_incremental_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spread, "TASK_ROWS", 1000)
    num_rows = 2000 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = AppendTable(spark, str(tmp_path), make_input_rows(spark, 0).schema)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }

    with temporary_settings(spark, large_input_conf):
        dedup.append_unseen(table, make_input_rows(spark, num_rows), 0)
        dedup.append_unseen(
            table,
            make_input_rows(spark, 2 * num_rows).filter(F.col("id") >= num_rows - 10),
            1,
        )

    rows_per_file = [
        count
        for _, count in table.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 2 * num_rows
    assert max(rows_per_file) < 1500


def test_hot_duplicates_are_dropped_to_avoid_skew(spark):
    duplicates_df = spark.range(2 * dedup.FLOOD_COPIES).selectExpr("NULL", "NULL", "1")
    _, deduplicated_df = dedup._size_and_drop_hot_duplicates(
        make_input_rows(spark, 50_000).union(duplicates_df)
    )
    assert deduplicated_df.count() == 50_001


@pytest.mark.parametrize("flood_copies", [2, 1000])
def test_deduplication_handles_nulls_duplicates_and_empty_batches(
    spark, tmp_path, monkeypatch, flood_copies
):
    monkeypatch.setattr(dedup, "FLOOD_COPIES", flood_copies)
    # The first two rows differ only in which column is null, so their hashes collide.
    initial_rows = [(None, 1, 1), (1, None, 1), (None, None, None)]
    batches = [initial_rows * 3, [], [*initial_rows, (2, 2, 1), (2, 2, 1)]]
    batches = [
        spark.createDataFrame(rows, "id long, day long, month long") for rows in batches
    ]
    table = make_append_table(batches[0], tmp_path)

    for batch_id, batch_df in enumerate(batches):
        dedup.append_unseen(table, batch_df, batch_id)

    assert to_multiset(table.read().drop(BATCH_ID_COLUMN)) == dict.fromkeys(
        [*initial_rows, (2, 2, 1)], 1
    )
