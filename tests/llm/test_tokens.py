"""Test token counts and packed sequences against the `tokenizers` library."""

import os
import struct
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm.packing import (
    DocumentChunk,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from duebook.llm.queries import packed_sequences, token_counts
from duebook.llm.token_counts import count_merges, count_tokens
from duebook.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    PreTokenReducer,
    PreTokenizer,
    read_tokenizer_definition,
)
from tests.compare import to_multiset
from tests.llm.corpora import (
    LANGUAGES,
    make_documents,
    generate_prose,
    with_edge_case_rows,
    write_corpus,
)

random = Random(3)
CHARACTERS = [
    chr(code_point)
    for code_point in range(sys.maxunicode + 1)
    if not 0xD800 <= code_point < 0xE000
]
ROWS = with_edge_case_rows(
    [
        *(
            generate_prose(random, random.randint(1, 600), lang)
            for lang in [*LANGUAGES] * 8
        ),
        generate_prose(random, 6000),
        *(
            "".join(random.choices([*CHARACTERS[:0x400], *" 's" * 99], k=2000))
            for _ in range(8)
        ),
        "".join(random.choices([*CHARACTERS[:0x20000], *" " * 9999], k=5000)),
        *("a " * num_tokens for num_tokens in (2047, 2048, 2049)),
    ]
)


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in ROWS
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_counts_match_reference(spark, tmp_path):
    expected = Counter(
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in zip(ROWS, reference_token_ids())
    )
    assert (
        to_multiset(token_counts(spark, write_corpus(tmp_path, documents=ROWS)))
        == expected
    )


def test_token_counts_match_reference_for_whitespace_sensitive_tokenizer(spark):
    name = "byte_bpe_50k.json"
    counts_df = count_tokens(make_documents(spark, ROWS), tokenizer_path(name)).drop(
        "n_bytes"
    )
    assert to_multiset(counts_df) == Counter(
        (row[0], len(ids)) for row, ids in zip(ROWS, reference_token_ids(name))
    )


def test_pre_tokenization_matches_reference_for_all_latin_character_pairs():
    pre_tokenizer = PreTokenizer(read_tokenizer_definition())
    reference = Tokenizer.from_file(tokenizer_path())
    latin_chars = [
        char for char in CHARACTERS[:0x250] if char.isprintable() and char != " "
    ]
    words = [separator.join(latin_chars) for separator in latin_chars]
    pre_tokenize = reference.pre_tokenizer.pre_tokenize_str
    normalise = reference.normalizer.normalize_str

    actual = pre_tokenizer.pre_tokens(pa.array(words))

    expected = [
        [pre_token for pre_token, _ in pre_tokenize(normalise(word))] for word in words
    ]
    pre_tokens = actual.vocabulary.take(actual.codes)
    assert (
        pa.LargeListArray.from_arrays(actual.offsets, pre_tokens).to_pylist()
        == expected
    )


def test_results_are_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr("duebook.llm.vocabulary._REMEMBERED_BYTES", 3000)

    def sum_lengths(words, lengths):
        return pa.array(words.totals(lengths.to_numpy()[words.codes]))

    count_chars = PreTokenReducer(
        PreTokenizer(read_tokenizer_definition()), len, pa.float64(), sum_lengths
    )

    for text in [generate_prose(random, 60) for _ in range(20)] * 2 + ["ka", "ka", ""]:
        assert count_chars(pa.array([text])).to_pylist() == [len("".join(text.split()))]


@given(
    st.text("ab", max_size=30),
    st.permutations("a,a a,b b,a ab,a aa,b aa,aa b,ab".split()),
)
def test_count_merges_matches_naive_bpe(word, merge_order):
    ranks = {tuple(pair.split(",")): rank for rank, pair in enumerate(merge_order)}
    symbols = list(word)
    while pairs := [
        (ranks[p], idx) for idx, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        _, idx = min(pairs)
        symbols[idx : idx + 2] = ["".join(symbols[idx : idx + 2])]
    assert count_merges(word, ranks) == len(word) - len(symbols)


def test_pack_balanced_prefers_lowest_cost_over_fewest_tokens():
    # The second sequence has more tokens than the first (7 vs. 6) but a lower cost (32 vs. 42).
    assert pack_balanced([6, 4, 3, 2], 10, attention_weight=1)[-1] == DocumentChunk(
        3, 0, 2, 1, 7
    )
    assert pack_balanced([6, 4, 3, 2], 10, attention_weight=0)[-1] == DocumentChunk(
        3, 0, 2, 0, 6
    )
    assert pack_balanced([6, 6, 6], 10, 1)[2:] == [
        DocumentChunk(2, 0, 4, 0, 6),
        DocumentChunk(2, 4, 2, 1, 6),
    ]


@given(st.lists(st.integers(1, 40), max_size=30))
def test_pack_balanced_matches_brute_force(lengths):
    sequences = [[] for _ in range(-(-sum(lengths) // 16))]
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    expected = []
    while pending:
        pending.sort()
        neg_remaining, doc_idx, start = pending.pop(0)
        costs = [sum(n + n * n / 2 for n in seq) for seq in sequences]
        candidates = [
            (costs[idx], idx)
            for idx, seq in enumerate(sequences)
            if sum(seq) - neg_remaining <= 16
        ]
        _, idx = min(
            candidates or [(sum(seq), idx) for idx, seq in enumerate(sequences)]
        )
        length = min(-neg_remaining, 16 - sum(sequences[idx]))
        expected.append(DocumentChunk(doc_idx, start, length, idx, sum(sequences[idx])))
        sequences[idx].append(length)
        pending += [(neg_remaining + length, doc_idx, start + length)] * (
            length < -neg_remaining
        )
    assert pack_balanced(lengths, 16, 0.5) == expected


def test_chunks_cover_every_token_once_and_fill_sequences(spark, tmp_path):
    rows = list(enumerate(text for _, text in ROWS))
    ids_by_doc = [[*token_ids, 1] for token_ids in reference_token_ids()]

    chunks = packed_sequences(spark, write_corpus(tmp_path, documents=rows)).collect()

    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[chunk.start :][: chunk.length])
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == dict(enumerate(map(len, ids_by_doc)))
    assert max(sequence_lengths.values()) == 2048
    assert 2048 * len(sequence_lengths) - sequence_lengths.total() < 2048


def test_packing_round_trips_documents_across_multiple_pools(spark):
    docs_df = make_documents(spark, ROWS).repartition(3, "text")
    chunks_df = pack_documents(docs_df, capacity=128, pool_tokens=5000)
    chunks_by_sequence = defaultdict(list)
    for chunk in chunks_df.orderBy("offset").collect():
        chunks_by_sequence[chunk.sequence_id].append(chunk)

    unpacked = Counter()
    for sequence in assemble_sequences(chunks_df, 128, pad_id=7).collect():
        ids, chunks = (
            struct.unpack("<128I", sequence.token_ids),
            chunks_by_sequence[sequence.sequence_id],
        )
        assert sequence.doc_ids == [chunk.doc_id for chunk in chunks]
        assert set(ids[sum(sequence.lengths) :]) <= {7}
        for chunk, end in zip(chunks, accumulate(sequence.lengths)):
            indexed_tokens = enumerate(ids[chunk.offset : end], chunk.start)
            unpacked.update((chunk.doc_id, *token) for token in indexed_tokens)

    docs_with_eos = [
        (row[0], [*ids, 1]) for row, ids in zip(ROWS, reference_token_ids())
    ]
    assert unpacked == Counter(
        (doc_id, *token) for doc_id, ids in docs_with_eos for token in enumerate(ids)
    )


def test_packing_is_independent_of_row_order(spark):
    forward_result, reversed_result = (
        to_multiset(
            pack_documents(
                make_documents(spark, rows).coalesce(1), pool_tokens=5000
            ).drop("token_ids")
        )
        for rows in (ROWS, ROWS[::-1])
    )
    assert forward_result == reversed_result
