"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from duebook.llm.shingles import ShingleSimilarity, find_candidate_texts
from duebook.llm.signature_tree import ShingleBlock
from tests.compare import to_multiset
from tests.llm.corpora import (
    make_documents,
    replace_words,
    generate_prose,
    with_edge_case_rows,
)


def make_texts():
    rng = Random(6)
    base_text = generate_prose(rng, 150)
    shared_prefix = generate_prose(rng, 60)
    long_text = generate_prose(rng, 20_000)
    numbered_words = [f"n{number}" for number in range(200)]
    edit_chain = [generate_prose(rng, 120)]
    while len(edit_chain) < 12:
        edit_chain.append(replace_words(rng, edit_chain[-1], 2))
    return [
        base_text,
        f"  {base_text.upper()} ",
        *(replace_words(rng, base_text, rng.randint(1, 6)) for _ in range(90)),
        *(
            replace_words(rng, base_text, rng.randint(1, 4), ["same"])
            for _ in range(40)
        ),
        *(
            f"{shared_prefix} {generate_prose(rng, rng.randint(1, 40))}"
            for _ in range(50)
        ),
        *edit_chain,
        # Boundary cases: 40 of 50 shingles meets the threshold exactly; 39 of 49 falls below it.
        *(
            " ".join(numbered_words[start:end])
            for start, end in [(0, 44), (0, 54), (99, 142), (99, 152)]
        ),
        *(
            long_text,
            replace_words(rng, long_text, 300),
            replace_words(rng, long_text, 600),
        ),
        *(
            "a b c",
            "A  b\nc",
            "a b c d",
            "É b c",
            "é b c",
            "a a a a a",
            "a a a a a a a",
        ),
        *(generate_prose(rng, 200, "cc") for _ in range(40)),
    ]


ROWS = with_edge_case_rows(make_texts())


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(min(width, len(words))))))


def brute_force_links(similarity):
    """Return each row's shingle set and the Jaccard index of every pair that meets the threshold."""
    shingle_sets = [make_shingles(text, similarity.width) for _, text in ROWS]
    return shingle_sets, {
        (left, right): overlap / union_size
        for left, right in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * overlap
        >= similarity.percent
        * (union_size := len(shingle_sets[left] | shingle_sets[right]))
    }


def brute_force_components(similarity):
    shingle_sets, edges = brute_force_links(similarity)
    components = [{row} for row in range(len(ROWS))]
    for left, right in edges:
        if components[left] is not components[right]:
            for row in (merged := components[left] | components[right]):
                components[row] = merged
    return shingle_sets, components


def min_component_id(component):
    return min(
        (ROWS[row][0] for row in component if ROWS[row][0] is not None), default=None
    )


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(ShingleSimilarity(), 4000), (ShingleSimilarity(3, 65), 1 << 19)],
)
def test_connected_components_match_brute_force(spark, similarity, block_shingles):
    docs = make_documents(spark, ROWS).repartition(5)

    groups_df = near_duplicate_groups(docs, similarity, block_shingles)

    assert to_multiset(groups_df.drop("set_digest")) == Counter(
        (doc_id, len(shingles), min_component_id(component), len(component))
        for (doc_id, _), shingles, component in zip(
            ROWS, *brute_force_components(similarity)
        )
    )


def test_finds_all_similar_pairs_across_blocks(spark):
    shingle_sets, edges = brute_force_links(ShingleSimilarity())
    ids = [
        min_component_id(
            row for row, other in enumerate(shingle_sets) if other == shingles
        )
        for shingles in shingle_sets
    ]
    expected = {
        (*sorted([ids[a], ids[b]]), jaccard)
        for (a, b), jaccard in edges.items()
        if jaccard < 1
    }

    pairs_df = find_similar_pairs(
        make_documents(spark, ROWS).repartition(3), block_shingles=3000
    )

    assert 0.8 in edges.values()
    assert to_multiset(pairs_df) == Counter(expected)


def test_keeps_one_row_per_component(spark):
    docs, (_, components) = make_documents(spark, ROWS), brute_force_components(
        ShingleSimilarity()
    )

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    expected = Counter(
        (min_component_id(component),) for component in set(map(frozenset, components))
    )
    assert to_multiset(deduplicated_df.select("doc_id")) == expected


def test_candidate_filter_excludes_texts_sharing_only_one_line(spark):
    rng = Random(7)
    shared_line = generate_prose(rng, 12)
    texts = [f"{shared_line} {generate_prose(rng, 300)}" for _ in range(60)]
    rows = list(enumerate([*texts, replace_words(rng, texts[0], 6)], 1))
    hashed_df = spark.createDataFrame(rows, "text_hash long, text string")

    assert set(to_multiset(find_candidate_texts(hashed_df, ShingleSimilarity()))) == {
        (1,),
        (61,),
    }


def make_block(shingle_sets):
    block = ShingleBlock(
        pa.array(map(sorted, shingle_sets)),
        np.array(list(map(len, shingle_sets))),
        ShingleSimilarity(),
    )
    return block, block.tree(np.arange(len(shingle_sets)))


def test_tree_prunes_unrelated_clusters_and_skips_connected_pairs():
    rng = Random(8)
    shingle_sets = [
        rng.sample(range(n % 8 * 100, n % 8 * 100 + 100), 96) for n in range(1024)
    ]
    block, tree = make_block(shingle_sets)

    assert len(list(block.leaf_pairs(tree, tree))) == 8 * 10
    assert block.components(tree, tree, np.arange(1024)).tolist() == [
        n % 8 for n in range(1024)
    ]


def test_bitmap_collisions_cause_no_false_negatives():
    rng = Random(9)
    shingle_sets = [
        set(rng.sample(range(n // 3 * 12, n // 3 * 12 + 12), 10)) for n in range(300)
    ]
    block, tree = make_block(shingle_sets)

    actual = {(*sorted(pair), overlap) for *pair, overlap in block.pairs(tree, tree)}

    all_pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(300), 2)
    )
    assert actual == {(a, b, overlap) for a, b, overlap in all_pairs if overlap >= 9}
