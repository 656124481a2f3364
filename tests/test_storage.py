"""Tests for incremental tables, monthly partition overwrites and scratch storage."""

from random import Random
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.session import temporary_settings
from duebook.storage import files, named
from duebook.storage.batches import AppendTable, KeyedTable
from duebook.storage.scratch import create_scratch_folder, working_tables
from duebook.storage.tables import store_months
from tests.books import MARCH
from tests.compare import to_multiset, list_stored_files

SCHEMA = StructType().add("name", "string").add("value", "long")


def make_df(spark, rows):
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=SCHEMA.names), SCHEMA
    ).coalesce(1)


def test_keyed_table_upserts_by_key_across_generations(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], generation_batches=3)
    assert table.last_batch() is None
    assert table.read().isEmpty()

    rng, expected_states = Random(1), {-1: {}}
    for batch_id in (0, 1, 2, 9, 10, 11, 12, 100):
        changes = dict.fromkeys(rng.sample(["a", "b", "c", "d", "", None], 2), batch_id)
        table.upsert(make_df(spark, list(changes.items())), batch_id)
        expected_states[batch_id] = expected_states[max(expected_states)] | changes
    table.upsert(make_df(spark, [("replayed", 0)]), 12)

    assert table.last_batch() == 100
    assert to_multiset(table.read()) == dict.fromkeys(expected_states[100].items(), 1)
    assert to_multiset(table.read(as_of=11)) == dict.fromkeys(
        expected_states[11].items(), 1
    )
    assert all("generation=12/" in file for file in table.read().inputFiles())


def get_total_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def test_merging_small_batches_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    view = f"{named.create_scratch_database(spark)}.totals"
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name"], generation_batches=3, view=view
    )

    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("value").alias("value"))

    large_df = spark.range(1_000_000).selectExpr(
        "hex(xxhash64(id)) AS name", "id AS value"
    )
    table.merge(
        large_df.union(make_df(spark, [("7", 100), (None, 200)])), 0, sum_by_name
    )
    initial_size = files.get_folder_size(spark, str(tmp_path))

    # Hadoop's file system statistics do not count vectored reads.
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        for batch_id, name in enumerate(["7", "new", None, "7", "7"], 1):
            bytes_before = get_total_bytes_read(spark)
            table.merge(make_df(spark, [(name, 1)]), batch_id, sum_by_name)
            assert 0 < get_total_bytes_read(spark) - bytes_before < initial_size / 5

    assert files.get_folder_size(spark, str(tmp_path)) < 1.01 * initial_size
    for df in (table.read(), spark.table(view)):
        changed_df = df.where("name IN ('7', 'new') OR name IS NULL")
        assert to_multiset(changed_df) == {("7", 103): 1, ("new", 1): 1, (None, 201): 1}
    assert table.read().count() == 1_000_003


def test_append_table_compacts_only_folders_from_current_run(spark, tmp_path):
    def append_batches(batch_ids):
        table = AppendTable(spark, str(tmp_path), SCHEMA, ["name"], merged_folders=2)
        for batch_id in batch_ids:
            table.append(make_df(spark, [("a", batch_id)]), batch_id)
        return table

    append_batches([0, 1])
    first_run_files = list_stored_files(tmp_path / "batches=0_0")
    table = append_batches([1, 2, 3, 3, 4, 5, 6])

    folders = {folder.name.removeprefix("batches=") for folder in tmp_path.iterdir()}
    assert folders == {"0_0", "1_4", "5_5", "6_6"}
    assert list_stored_files(tmp_path / "batches=0_0") == first_run_files
    parquet_df = spark.read.parquet(str(tmp_path)).select("name", "value", "batch_id")
    assert (
        to_multiset(table.read())
        == to_multiset(parquet_df)
        == {("a", n, n): 1 for n in range(7)}
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialise:
        (file,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, ["name"])
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, [("a", 5)]), batch_id)
    assert to_multiset(table.read()) == {("a", 5, 0): 1, ("a", 5, 1): 1}


def test_failed_month_overwrite_preserves_existing_rows(spark, tmp_path):
    df = spark.range(8, numPartitions=4).withColumn("report_date", F.lit(MARCH))
    store_months(df, str(tmp_path), [MARCH])
    failing_df = df.withColumn(
        "id", F.expr("if(id = 7, raise_error('lost task'), -id)")
    )

    with pytest.raises(Exception, match="lost task"):
        store_months(failing_df, str(tmp_path), [MARCH])

    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(df)
    assert to_multiset(store_months(df.limit(1), str(tmp_path), [MARCH])).total() == 1


def create_spark_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_uses_shared_checkpoint_dir():
    assert create_scratch_folder(
        create_spark_session("yarn", "hdfs:///shared")
    ).startswith("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(create_spark_session(master))
