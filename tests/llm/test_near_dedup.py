import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_words, with_clashing_columns
from tests.support import to_multiset, collect_as_dict, make_df
from tillstar.llm.components import label_components
from tillstar.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tillstar.llm.sketch import band_keys, shingle_sets, similarity_sketches


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(texts):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(doc_shingles.items(), 2)
        if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    return [
        (doc_id, len(doc_shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_components(doc_shingles, edges).items()
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \n\x0b\xa0", max_size=30), min_size=1, max_size=5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    hash_sets = [hashes[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert [len(hash_set) for hash_set in hash_sets] == [
        len(shingles(text)) for text in texts
    ]
    for a, b in combinations(range(len(texts)), 2):
        assert len({*hash_sets[a]} & {*hash_sets[b]}) == len(
            shingles(texts[a]) & shingles(texts[b])
        )


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketches_are_dense_and_estimate_jaccard_with_full_recall_at_threshold(union):
    n_pairs, n_shared = 1000, 3 * union // 4
    elements = (
        np.random.default_rng(1).integers(0, 2**63, (n_pairs, union)).astype(np.uint64)
    )
    full_sketches = similarity_sketches(
        elements.ravel(), np.arange(n_pairs + 1) * union, 128
    )
    subset_sketches = similarity_sketches(
        elements[:, :n_shared].ravel(), np.arange(n_pairs + 1) * n_shared, 128
    )
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.std() <= 1.05 * (0.75 * 0.25 / 128) ** 0.5
    assert (
        (band_keys(full_sketches, 32) == band_keys(subset_sketches, 32))
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_documents=12)]
)
def test_components_match_brute_force(spark, similarity):
    rng = random.Random(3)
    base_words = generate_words(1, 120)
    shared_prefix = generate_words(2, 80)
    edit_chain = [generate_words(3, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    word_lists = [
        *(apply_random_edits(base_words, rng, rng.randint(1, 5)) for _ in range(120)),
        *(
            shared_prefix + generate_words(100 + i, rng.randint(8, 60))
            for i in range(80)
        ),
        *edit_chain,
        *[generate_words(4, 30)] * 20,
    ]
    texts = dict(
        zip(rng.sample(range(-500, 500), len(word_lists)), map(" ".join, word_lists))
    )
    result = find_near_duplicates(documents(spark, texts).repartition(3), similarity)
    assert to_multiset(result) == to_multiset(brute_force_near_duplicates(texts))


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(5, 150_000)
    texts = {
        1: "a b c d e f g h",
        2: "A  b\nc d e f G",
        3: "a b c d e f",
        4: "É x",
        5: "é x",
        6: "é X ",
        7: "",
        8: " ",
        9: " ".join(long_doc_words),
        10: " ".join(long_doc_words[1000:]),
        11: " ".join(long_doc_words[:100_000] + generate_words(6, 50_000)),
    }
    rows = [*texts.items(), (5, "é x"), (None, "é x"), (12, None)]
    result = find_near_duplicates(with_clashing_columns(documents(spark, rows)))
    expected = brute_force_near_duplicates(texts) + [
        (5, 1, 5, True),
        (None, 1, None, True),
        (12, 0, 12, True),
    ]
    assert {(2, 3, 1, False), (3, 2, 3, True)} < set(expected)
    assert to_multiset(result) == to_multiset(expected)


def test_finds_components_larger_than_per_task_edge_limit(spark, tmp_path):
    rng = random.Random(7)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1000, leaf) for leaf in range(900, 1100)),
        *(rng.sample(range(2000, 2200), 2) for _ in range(100)),
    ]
    rng.shuffle(edges)
    edges_df = make_df(spark, edges, a="bigint", b="bigint")
    result = label_components(edges_df, str(tmp_path), links_in_memory=64)
    assert collect_as_dict(result, "node", "component") == find_components(
        {node for edge in edges for node in edge}, edges
    )
