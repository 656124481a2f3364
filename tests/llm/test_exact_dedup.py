"""Test streaming deduplication against reference SQL across restarts, failures and hash collisions."""

from collections import Counter
from random import Random

from duebook.llm.exact_dedup import DedupStream, drop_exact_copies
from duebook.llm.queries import exact_duplicates
from duebook.llm.tables import DOCUMENTS
from tests.compare import assert_matches_sql, to_multiset, list_stored_files
from tests.llm.corpora import (
    make_documents,
    generate_prose,
    with_edge_case_rows,
    write_corpus,
)
from tests.stops import stopped_at_write

random = Random(4)
LONG_TEXT = generate_prose(random, 50_000)
TEXTS = [
    "a b",
    "ab",
    "a\tb",
    "A b",
    "a\xa0b",
    "😀 c",
    "😀c ",
    LONG_TEXT,
    f"{LONG_TEXT}\n",
    f"{LONG_TEXT}!",
]


def test_deduplicates_new_files_against_existing_state_after_failure(spark, tmp_path):
    data_dir = write_corpus(tmp_path / "a corpus", documents=with_edge_case_rows(TEXTS))
    output_dir = tmp_path
    assert_matches_sql(
        exact_duplicates(spark, data_dir, str(output_dir)), "exact_duplicates", data_dir
    )
    existing_files = list_stored_files(output_dir / "exact_duplicates" / "arrivals")

    new_rows = [
        (100, "  a b  "),
        (101, LONG_TEXT),
        (-1, "😀\nc"),
        (102, "new"),
        (103, "n e w"),
    ]
    write_corpus(tmp_path / "a corpus", documents=new_rows)
    with stopped_at_write(2, finished=False):
        exact_duplicates(spark, data_dir, str(output_dir))

    assert_matches_sql(
        exact_duplicates(spark, data_dir, str(output_dir)), "exact_duplicates", data_dir
    )
    new_files = (
        list_stored_files(output_dir / "exact_duplicates" / "arrivals") - existing_files
    )
    assert spark.read.parquet(*map(str, new_files)).count() == len(new_rows)


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    rows = [(n, f"text {n % 400}{' ' * (n % 3)}") for n in range(1000)]
    data_dir = write_corpus(tmp_path, documents=rows)
    source_path = DOCUMENTS.path(data_dir)
    stream_dir = str(tmp_path / "stream")

    stream = DedupStream(
        spark, source_path, DOCUMENTS.schema, stream_dir, digest_bytes=1
    ).catch_up()

    assert_matches_sql(stream.decisions().drop("locator"), "exact_duplicates", data_dir)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = make_documents(
        spark, [(3, "a b"), (3, "a b"), (1, "ab"), (None, "a b"), (5, None), (6, "")]
    )

    deduplicated_df = drop_exact_copies(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(3, "a b"), (5, None)]
    )


def test_streams_from_source_path_only_when_table_is_unfiltered(spark, tmp_path):
    path = DOCUMENTS.path(write_corpus(tmp_path, documents=[(1, "a"), (2, "b")]))
    docs = spark.read.parquet(path)

    assert DedupStream.over(docs).source.endswith(path)
    assert not DedupStream.over(docs.filter("doc_id = 1")).source.endswith(path)
