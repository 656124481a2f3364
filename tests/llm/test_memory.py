"""Test that the operators' off-heap memory usage is bounded and that the memory is released."""

from random import Random

import pyarrow as pa
import pytest

from duebook.llm.exact_dedup import DedupStream, drop_exact_copies
from duebook.llm.packing import pack_documents
from duebook.llm.vocabulary import (
    PreTokenReducer,
    PreTokenizer,
    read_tokenizer_definition,
)
from duebook.llm.words import SLICE_BYTES
from duebook.llm.workers import map_batches, configure_workers
from duebook.session import temporary_settings
from tests.llm.corpora import make_documents, generate_prose

ROCKSDB_CONF_PREFIX = "spark.sql.streaming.stateStore.rocksdb"


def test_arrow_and_numpy_share_system_allocator_in_workers(spark):
    def get_allocator_name(batches):
        for _ in batches:
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    assert map_batches(spark.range(1), get_allocator_name, "name string").collect() == [
        ("system",)
    ]


def test_preserves_existing_allocator_settings(spark, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext, "environment", {"MALLOC_MMAP_THRESHOLD_": "4096"}
    )

    configure_workers(spark)

    assert spark.sparkContext.environment["MALLOC_MMAP_THRESHOLD_"] == "4096"
    assert spark.sparkContext.environment["ARROW_DEFAULT_MEMORY_POOL"] == "system"


def test_cached_results_count_towards_word_cache_limit(monkeypatch):
    monkeypatch.setattr("duebook.llm.vocabulary._REMEMBERED_BYTES", 100_000)

    def take_first_value(words, values):
        return values.take(words.codes[words.offsets[:-1]])

    reducer = PreTokenReducer(
        PreTokenizer(read_tokenizer_definition()),
        lambda _: bytes(1000),
        pa.binary(),
        take_first_value,
    )
    rng = Random(11)
    baseline_bytes = pa.total_allocated_bytes()

    for _ in range(100):
        assert reducer(pa.array([generate_prose(rng, 30)])).to_pylist() == [bytes(1000)]
        assert pa.total_allocated_bytes() - baseline_bytes < 250_000


def test_packing_output_batch_size_is_bounded(spark, monkeypatch):
    def map_batches_with_sizes(df, function, schema):
        def append_batch_size(batches):
            for batch in function(batches):
                yield batch.append_column(
                    "batch_bytes", pa.repeat(batch.nbytes, len(batch))
                )

        return map_batches(df, append_batch_size, schema.add("batch_bytes", "long"))

    monkeypatch.setattr("duebook.llm.packing.map_batches", map_batches_with_sizes)
    docs = spark.range(1500, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a ', 999) text"
    )

    stats_df = pack_documents(docs).selectExpr("sum(length)", "max(batch_bytes)")

    [(total_tokens, max_batch_bytes)] = stats_df.collect()
    assert total_tokens == 1500 * 1000
    assert max_batch_bytes < 1.1 * SLICE_BYTES


@pytest.mark.parametrize(
    ("own", "megabytes"),
    [({}, "64"), ({f"{ROCKSDB_CONF_PREFIX}.maxMemoryUsageMB": "200"}, "200")],
)
def test_dedup_state_stores_share_bounded_cache(spark, monkeypatch, own, megabytes):
    conf_keys = (
        f"{ROCKSDB_CONF_PREFIX}.boundedMemoryUsage",
        f"{ROCKSDB_CONF_PREFIX}.maxMemoryUsageMB",
    )
    captured_settings = []
    read_state = DedupStream._state

    def capture_settings(stream):
        captured_settings.append([spark.conf.get(key, None) for key in conf_keys])
        return read_state(stream)

    monkeypatch.setattr(DedupStream, "_state", capture_settings)
    with temporary_settings(spark, own):
        assert (
            drop_exact_copies(make_documents(spark, [(1, "a b"), (2, "ab")])).count()
            == 1
        )
        assert [spark.conf.get(key, None) for key in conf_keys] == [
            own.get(key) for key in conf_keys
        ]

    assert captured_settings == [["true", megabytes]]
