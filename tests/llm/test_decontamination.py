"""Test automaton-based decontamination against a brute-force n-gram search."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from duebook.llm.decontamination import drop_contaminated, find_contamination
from duebook.llm.queries import benchmark_overlap
from tests.compare import to_multiset
from tests.llm.corpora import (
    make_documents,
    generate_prose,
    with_edge_case_rows,
    write_corpus,
)

random = Random(2)
LONG = generate_prose(random, 25, "bb")
OTHER = generate_prose(random, 14)
BENCHMARK_ITEMS = [
    *[(9, LONG)] * 2,
    (10, " ".join(LONG.split()[3:16])),
    (11, OTHER),
    (11, "Forty-two é"),
    (12, "la la"),
    (13, "?!"),
    (14, None),
    (None, "nameless answer"),
]
ROWS = with_edge_case_rows(
    [
        f"😀 é {LONG} and FORTY two é.",
        " -- ".join(LONG.split()[5:15]),
        " ".join(LONG.split()[:9]),
        f"x{' '.join(OTHER.split()[:10])}",
        "forty two É; lala la; la la la, then la la",
        f"{generate_prose(random, 30_000)} {OTHER} a nameless answer",
        *(generate_prose(random, 40) for _ in range(10)),
    ]
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def search(text):
    """Return the text's words, the matched word positions and the matching benchmark item IDs."""
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return words, sorted(matched_positions), sorted(map(str, item_ids - {None}))


def test_counts_and_digests_match_brute_force(spark, tmp_path):
    expected = Counter()
    for doc_id, text in ROWS:
        words, matched_positions, item_ids = search(text)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        ] += 1

    data_dir = write_corpus(tmp_path, documents=ROWS, benchmark=BENCHMARK_ITEMS)

    assert to_multiset(benchmark_overlap(spark, data_dir)) == expected


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 800])
def test_spans_index_original_text_regardless_of_automaton_count(
    spark, automaton_bytes
):
    docs = make_documents(spark, ROWS)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    texts = dict(ROWS[:6])

    matches_df = find_contamination(
        make_documents(spark, texts.items()), benchmark_df, 10, automaton_bytes
    )
    clean_df = drop_contaminated(docs, benchmark_df, 10, automaton_bytes)

    for row in matches_df.collect():
        words, matched_positions, item_ids = search(texts[row.doc_id])
        span_text = " ".join(
            texts[row.doc_id][span.start : span.end] for span in row.spans
        )
        assert [
            i for span in row.spans for i in range(span.first_word, span.end_word)
        ] == matched_positions
        assert (split_words(span_text), row.item_ids) == (
            [words[i] for i in matched_positions],
            item_ids,
        )
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == Counter(
        r for r in ROWS if not search(r[1])[1]
    )
