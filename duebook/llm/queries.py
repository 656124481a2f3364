"""Corpus report queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.decontamination import find_contamination
from duebook.llm.exact_dedup import DedupStream
from duebook.llm.jaccard_join import near_duplicate_groups
from duebook.llm.language_id import LanguageProfiles, identify_languages
from duebook.llm.packing import MAX_SEQUENCE_TOKENS, pack_documents
from duebook.llm.quality import score_quality
from duebook.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, is_held_out
from duebook.llm.token_counts import count_tokens
from duebook.llm.toxicity import ToxicityModel, score_toxicity
from duebook.llm.url_filter import RULE_SCHEMA, classify_urls
from duebook.storage.scratch import resolve_output_folder

# For toxicity a false negative costs more than a false positive, so its threshold is lower.
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# The default crawl policy, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    contamination_df = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the maximum sequence length."""
    counts_df = count_tokens(DOCUMENTS.read(spark, data_dir), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > MAX_SEQUENCE_TOKENS)


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates after whitespace normalisation, and mark which document to keep.

    Runs with the same `output_dir` are incremental: only newly added files are hashed.
    """
    folder = resolve_output_folder(spark, output_dir, "exact_duplicates")
    stream = DedupStream(spark, DOCUMENTS.path(data_dir), DOCUMENTS.schema, folder)
    return stream.catch_up().decisions().drop("locator")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with models fitted on the training split."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = ToxicityModel.learn(
        docs, LABELS.read(spark, data_dir).filter(~is_held_out())
    )
    return _with_prediction(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(DOCUMENTS.read(spark, data_dir)).drop("set_digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with classifiers co-trained from the training split's labels."""
    train_labels = LABELS.read(spark, data_dir).filter(~is_held_out())
    return _with_prediction(
        score_quality(DOCUMENTS.read(spark, data_dir), train_labels), QUALITY_THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with profiles built from the training split."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions_df = identify_languages(
        docs, LanguageProfiles.learn(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`; pages matching no rule are allowed."""
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA).coalesce(1)
    return classify_urls(PAGES.read(spark, data_dir), rules_df)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(DOCUMENTS.read(spark, data_dir), tokenizer_path).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _with_prediction(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    other_columns = scores_df.drop("doc_id", "score").columns
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *other_columns
    )


def _array_size(array_col: Column) -> Column:
    return F.size(array_col).cast("long")
