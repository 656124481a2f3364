"""Test the range join against brute-force matching of URLs to rules. All URLs are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from duebook.llm.queries import url_verdicts
from duebook.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.compare import assert_matches_sql, to_multiset
from tests.llm.corpora import with_clashing_columns, write_corpus

URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://EXAMPLE.com/en/a?x=http://b/",
    "http://example.com/EN/",
    "http://example.com?/en/",
    "http://example.com:80/en/",
    "http://notexample.com/en/",
    "http://example-x.com/en/",
    "https://www.example.com/en/#top",
    "https://a.www.example.com/en",
    "http://É.example.net/es/😀",
    "http://net/fr/\nmore",
    "http://example.org/fr/",
    f"http://{'a.' * 5000}example.net/fr/{'b' * 50_000}",
]


def test_default_rules_match_sql_on_edge_case_urls(spark, tmp_path):
    pages = [*enumerate(URLS), (5, URLS[5]), (None, URLS[11])]
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_matches_sql(url_verdicts(spark, data_dir), "url_verdicts", data_dir)


@pytest.mark.parametrize("ranges", [1, 13])
def test_nested_rules_apply_across_range_partitions(spark, ranges):
    rng = Random(9)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(rng.choices(["/", "/x"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(600)]
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]

    classified_df = classify_urls(
        with_clashing_columns(spark.createDataFrame(pages, "page_id long, url string")),
        spark.createDataFrame(
            [*rules, ("block", None, "/"), (None, "a", "")], RULE_SCHEMA
        ),
        default="unknown",
        ranges=ranges,
    )

    expected = Counter()
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("unknown", None))
        expected[page_id, host, path, rule, verdict] += 1
    assert to_multiset(classified_df) == expected


@pytest.mark.parametrize("page_id", ["id", "7L", "CAST(NULL AS LONG)"])
def test_skewed_host_is_distributed_across_partitions(spark, page_id):
    ids_df = spark.range(5000, numPartitions=24)
    pages_df = ids_df.selectExpr(
        f"{page_id} AS page_id", "'http://busy.example.com/' AS url"
    )
    rules_df = spark.createDataFrame([("block", "Example.com", None)], RULE_SCHEMA)

    partition_counts = (
        classify_urls(pages_df, rules_df)
        .groupBy(F.spark_partition_id(), "verdict")
        .count()
        .collect()
    )

    assert {row.verdict for row in partition_counts} == {"block"}
    assert sum(row["count"] for row in partition_counts) == 5000
    assert max(row["count"] for row in partition_counts) < 5000 / 4
