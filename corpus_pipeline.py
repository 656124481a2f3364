"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last are filters that return a subset of their input rows unchanged. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.decontamination import drop_contaminated
from duebook.llm.exact_dedup import drop_exact_copies
from duebook.llm.jaccard_join import drop_near_duplicates
from duebook.llm.language_id import LanguageProfiles, drop_unidentified
from duebook.llm.packing import pack_documents
from duebook.llm.tables import BENCHMARK, DOCUMENTS
from duebook.storage.scratch import materialise, working_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match no language in the corpus."""
    return drop_unidentified(docs, LanguageProfiles.learn(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-word n-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its token ids."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
