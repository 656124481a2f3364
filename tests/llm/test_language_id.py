"""Test rank-order n-gram profiles against a reference implementation and on held-out documents."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from duebook.llm.language_id import (
    LanguageProfiles,
    drop_unidentified,
    identify_languages,
)
from duebook.llm.queries import document_languages
from duebook.llm.tables import DOCUMENTS
from tests.compare import assert_same_rows, to_multiset
from tests.llm.corpora import (
    LANGUAGES,
    make_documents,
    generate_prose,
    with_edge_case_rows,
)

random = Random(8)
TRAINING_TEXTS = {lang: generate_prose(random, 2000, lang) for lang in LANGUAGES}
# Give two languages identical profiles so that all their documents exercise tie-breaking.
TRAINING_TEXTS["ab"] = TRAINING_TEXTS["aa"]


def build_ngram_profile(text, size):
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text or "")
    padded_words = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def training(spark):
    rows = [(0, text, lang) for lang, text in TRAINING_TEXTS.items()]
    return make_documents(
        spark, [*rows, (1, "zzz " * 9999, None), (2, None, "dd"), (3, "123", "ee")]
    )


def test_distances_match_reference_implementation(spark, training):
    rows = with_edge_case_rows(
        generate_prose(random, num_words, lang)
        for lang in LANGUAGES
        for num_words in (2, 5000)
    )
    lang_profiles = {
        lang: build_ngram_profile(text, 120) for lang, text in TRAINING_TEXTS.items()
    }

    predictions_df = identify_languages(
        make_documents(spark, rows), LanguageProfiles.learn(training, 120, 40)
    )

    expected = []
    for doc_id, text in rows:
        doc_profile = build_ngram_profile(text, 40)
        distance, lang = min(
            (
                sum(
                    abs(lang_profile.index(g) - rank) if g in lang_profile else 120
                    for rank, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in lang_profiles.items()
        )
        prediction = (
            (lang, 1 - distance / len(doc_profile) / 120)
            if doc_profile
            else ("und", 0.0)
        )
        expected.append((doc_id, *prediction))
    assert_same_rows([tuple(row) for row in predictions_df.collect()], expected)


def test_drops_texts_without_letters_or_in_unknown_script(spark, training):
    texts = [
        generate_prose(random, 3, "bb"),
        generate_prose(random, 900, "cc"),
        None,
        "12 + 3",
        "другой язык",
    ]
    docs = make_documents(spark, enumerate(texts))

    with_profiles_df = drop_unidentified(docs, LanguageProfiles.learn(training))
    without_profiles_df = drop_unidentified(docs, LanguageProfiles.learn(docs))

    assert to_multiset(with_profiles_df) == to_multiset(docs.filter("doc_id < 2"))
    assert to_multiset(without_profiles_df) == to_multiset(
        docs.filter("doc_id IN (0, 1, 4)")
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).filter("held_out")
    eval_df = predictions_df.join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.99
    )
