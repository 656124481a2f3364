"""Test the pipeline stages in sequence, and every query on an empty corpus."""

from random import Random

import pytest

import corpus_pipeline
from duebook.catalog import discover_queries
from duebook.llm import queries
from tests.llm.corpora import (
    make_documents,
    replace_words,
    generate_prose,
    write_corpus,
)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = Random(10)
    clean_rows = [
        (n, generate_prose(rng, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    clean_rows += [
        (20, generate_prose(rng, 20_000), None),
        (None, generate_prose(rng, 9), "aa"),
    ]
    benchmark_text = generate_prose(rng, 12)
    expected_drops = {
        "language_id": [
            (30, None, "aa"),
            (31, "", "aa"),
            (32, "1+1", "aa"),
            (33, "язык", None),
        ],
        "exact_dedup": [
            clean_rows[0],
            (40, clean_rows[1][1].replace(" ", "", 3), "bb"),
        ],
        "jaccard_join": [
            (50 + n, replace_words(rng, clean_rows[2][1], 2), "aa") for n in range(3)
        ],
        "decontamination": [
            (60, f"{generate_prose(rng, 99)} {benchmark_text.upper()}", "aa")
        ],
    }
    rows = clean_rows + sum(expected_drops.values(), [])
    data_dir, docs = write_corpus(
        tmp_path, benchmark=[(0, benchmark_text)]
    ), make_documents(spark, rows)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES

    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        dropped_df = (
            input_df.exceptAll(docs).select("doc_id", "text", "lang").orderBy("doc_id")
        )
        assert [tuple(row) for row in dropped_df.collect()] == expected_drops[name]

    assert {row.doc_id for row in pack_stage(spark, docs, data_dir).collect()} == {
        r[0] for r in clean_rows
    }


@pytest.mark.parametrize(
    "query", [*discover_queries(queries).values(), corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
