"""Test that results are unchanged when every task reading the documents fails once and is retried."""

from random import Random

import pytest
from pyspark import TaskContext

from duebook.llm.exact_dedup import drop_exact_copies
from duebook.llm.jaccard_join import near_duplicate_groups
from duebook.llm.packing import pack_documents
from duebook.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.llm.corpora import (
    make_documents,
    replace_words,
    generate_prose,
    with_edge_case_rows,
)

random = Random(11)
# These credentials are fake test data.
TEXTS = [
    f"{generate_prose(random, 100)} token=m4deUpKey{number % 7}" for number in range(30)
]
ROWS = with_edge_case_rows(
    [*TEXTS, *TEXTS[:5], *(replace_words(random, text, 1) for text in TEXTS[:10])]
)


def fail_first_attempt(df, marker_dir):
    """Pass all rows through, then write a marker file and fail on each task's first attempt."""

    def inject_failure(batches):
        yield from batches
        if (task_context := TaskContext.get()).attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("lost for the test")

    return df.mapInArrow(inject_failure, df.schema)


def pack_small_pools(docs):
    return pack_documents(docs, capacity=128, pool_tokens=1000)


def judge_test_urls(docs):
    pages = docs.selectExpr(
        "doc_id AS page_id", "concat('http://h', doc_id % 3, '.test/') AS url"
    )
    rules = docs.sparkSession.createDataFrame([("block", "h1.test", "/")], RULE_SCHEMA)
    return classify_urls(pages, rules)


@pytest.mark.parametrize(
    "operator",
    [drop_exact_copies, near_duplicate_groups, judge_test_urls, pack_small_pools],
)
def test_task_retries_do_not_change_results(spark, tmp_path, operator):
    docs = make_documents(spark, ROWS).repartition(3, "doc_id")

    retried_rows = operator(fail_first_attempt(docs, tmp_path)).collect()

    assert any(tmp_path.iterdir())
    assert sorted(map(repr, retried_rows)) == sorted(
        map(repr, operator(docs).collect())
    )
