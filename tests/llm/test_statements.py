"""Test the corpus queries against their reference SQL on the sample corpus and on edge cases."""

import pytest

from duebook.catalog import discover_queries
from duebook.llm import queries
from duebook.statements import has_statement
from tests.compare import assert_matches_sql
from tests.llm.corpora import with_edge_case_rows, write_corpus

SQL_QUERIES = [
    query for name, query in discover_queries(queries).items() if has_statement(name)
]


@pytest.mark.parametrize("query", SQL_QUERIES)
def test_query_matches_sql_on_sample_corpus(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query.__name__, sample_dir)


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.near_duplicates])
def test_query_matches_sql_on_edge_cases(spark, tmp_path, query):
    numbered_text = " ".join(f"n{number}" for number in range(40))
    rows = with_edge_case_rows(
        [numbered_text, f"{numbered_text.upper()} and on", "n1 n2, n3"]
    )
    benchmark_items = [
        (10, numbered_text[:50]),
        (9, "N2 n3"),
        (9, "x"),
        (None, "no id"),
        (8, None),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=benchmark_items)

    assert_matches_sql(query(spark, data_dir), query.__name__, data_dir)
