from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoal.llm import jaccard, queries
from shoal.llm.cliques import is_close_to_core
from shoal.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from shoal.llm.minhash import BayesianPruner, compute_signatures
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_rng,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.tables import assert_result_equal


def brute_force(texts, threshold=0.8, width=5):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    inverted_index = defaultdict(list)
    adjacency = defaultdict(set)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for (a, b), overlap in Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    ).items():
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    class_ids = {}
    for root in sorted(texts):
        frontier = {root} - class_ids.keys()
        while frontier:
            class_ids |= dict.fromkeys(frontier, root)
            frontier = {
                neighbor for doc_id in frontier for neighbor in adjacency[doc_id]
            } - class_ids.keys()
    return [(doc_id, class_ids[doc_id], len(adjacency[doc_id])) for doc_id in texts]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.integers(0, len(words), num_edits):
        words[position] = f"edit{rng.integers(10**6)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, folder):
    texts = {
        doc["doc_id"]: doc["text"] for doc in stored(folder, "documents").to_pylist()
    }
    assert_result_equal(
        queries.near_duplicate_classes(spark, folder), brute_force(texts)
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.5, 2)])
def test_join_handles_large_clusters_chains_and_threshold_boundary(
    spark, spread_out, settings, threshold, width
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = make_rng()
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 200)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    boundary_texts = [
        " ".join(map(str, range(num_words))) for num_words in (104, 84, 67)
    ]
    texts = [
        *chain,
        *boundary_texts,
        *[base] * 100,
        base.upper(),
        *(apply_random_edits(rng, base, i % 5 + 1) for i in range(120)),
    ]
    texts += [f"{passage} {random_text(rng, 30)}" for _ in range(40)] + [
        None,
        None,
        "",
        " ",
        "hi",
        "Hi\n",
        "hi you",
    ]
    texts += [
        long_text := random_text(rng, 40_000),
        apply_random_edits(rng, long_text, 100),
    ]
    actual = jaccard_join(
        with_conflicting_columns(make_documents(spark, texts)),
        SimilarityConfig(threshold, width, block_rows=16),
    )
    assert_result_equal(actual, brute_force(dict(enumerate(texts)), threshold, width))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def spy_tiles(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    rng, num_docs = make_rng(), 20_000
    base = random_text(rng, 150)
    actual = jaccard_join(
        make_documents(
            spark, [apply_random_edits(rng, base, 1) for _ in range(num_docs)]
        )
    )
    assert_result_equal(
        actual.groupBy("class_id", "n_links").count(), [(0, num_docs - 1, num_docs)]
    )
    # Each document is assigned to about one tile per LSH band, rather than one per block in each band.
    assert sum(tile_row_counts) < 60 * num_docs


def test_preserves_edges_between_cliques_and_to_non_clique_duplicates(
    spark, spread_out
):
    rng = make_rng()
    bases = [
        base := random_text(rng, 150),
        apply_random_edits(rng, base, 2),
        random_text(rng, 150),
    ]
    texts = [
        apply_random_edits(rng, base, num_edits)
        for base in bases
        for num_edits in [1] * 50 + [2, 3, 4] * 3
    ]
    texts += texts[:20]
    docs = make_documents(spark, texts)
    assert_result_equal(
        jaccard_join(docs.union(docs), SimilarityConfig(block_rows=8)),
        brute_force(dict(enumerate(texts))),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_sets_close_to_same_core_form_a_clique(threshold):
    subsets = [
        set(subset) for size in range(1, 13) for subset in combinations(range(12), size)
    ]
    for core in (np.arange(size) for size in (1, 8, 10)):
        members = [
            subset
            for subset in subsets
            if is_close_to_core(np.array(sorted(subset)), core, threshold)
        ]
        assert members and all(
            len(a & b) / len(a | b) >= threshold for a, b in combinations(members, 2)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    values = make_rng().integers(0, 2**64, (2000, 120), np.uint64)
    sets = np.concatenate([values[:, :90], values[:, 10:100], values[:, 30:]])
    signatures = compute_signatures(sets.ravel(), np.arange(len(sets) + 1) * 90)
    left_indices = np.arange(2000)
    pruner = BayesianPruner.of(0.8, SimilarityConfig.tolerance)
    assert (
        len(pruner.survivors(signatures, left_indices, left_indices + 2000)[0]) == 2000
    )
    assert len(pruner.survivors(signatures, left_indices, left_indices + 4000)[0]) == 0


def test_deduplication_keeps_one_row_per_class(spark):
    rng = make_rng()
    text_a = random_text(rng, 100)
    text_b = random_text(rng, 100)
    expected_rows = [
        (1, text_a, None, None),
        (5, text_b, "en", ""),
        (None, text_a, "", ""),
        (8, None, "", ""),
        (9, "", "", ""),
    ]
    duplicate_rows = [
        (2, text_a, "de", "x"),
        (3, apply_random_edits(rng, text_a, 1), None, None),
        expected_rows[1],
        expected_rows[1],
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(expected_rows + duplicate_rows, DOCUMENT_SCHEMA)
    )
    assert_result_equal(
        drop_near_duplicates(docs),
        with_conflicting_columns(spark.createDataFrame(expected_rows, DOCUMENT_SCHEMA)),
    )
    assert_result_equal(jaccard_join(docs.limit(0)), [])
