"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyard.llm import jaccard
from tallyard.llm.arrays import RaggedArray
from tallyard.llm.components import connected_components
from tallyard.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tallyard.llm.tiles import LEFT, RIGHT, Tile
from tallyard.session import with_default_settings, create_local_df
from tests.llm.texts import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows, collect_rows


def mutate_text(rng, text):
    tokens = text.split()
    pos = rng.randrange(len(tokens) + 1)
    tokens[pos : pos + rng.randrange(3)] = generate_text(rng, rng.randrange(3)).split()
    return " ".join(tokens)


def generate_near_duplicates(seed):
    """Generate texts by repeated small edits, so the similarity graph has stars and long chains."""
    rng = Random(seed)
    texts = [generate_text(rng, size) for size in (1, 2, 8, 20, 40, 60, 90, 200)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(40)]
    for _ in range(350):
        texts.append(mutate_text(rng, rng.choice([*texts[:8], *texts[-8:]])))
    return rng.sample(texts, len(texts))


def reference_similar_pairs(sets, threshold):
    min_similarity = Fraction(str(threshold))
    for (left, left_set), (right, right_set) in combinations(enumerate(sets), 2):
        if left_set and len(left_set & right_set) >= min_similarity * len(
            left_set | right_set
        ):
            yield left, right, len(left_set & right_set), len(
                left_set & right_set
            ) / len(left_set | right_set)


def reference_connected_components(num_nodes, edges):
    groups = list(range(num_nodes))
    for left, right, *_ in edges:
        low, high = sorted((groups[left], groups[right]))
        groups = (
            [low if group == high else group for group in groups]
            if low < high
            else groups
        )
    return groups


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, 3, counters=64),
        SimilarityConfig(1, 0.5, tile_shingles=150),
    ],
    ids=str,
)
def test_groups_match_brute_force(spark, rule):
    texts = generate_near_duplicates(rule.shingle_words)
    sets = [shingles(text, rule.shingle_words) for text in texts]
    groups = reference_connected_components(
        len(sets), reference_similar_pairs(sets, rule.threshold)
    )
    with with_default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = find_similar_groups(make_documents_df(spark, texts), rule)
    assert_same_rows(
        result_df, zip(range(len(sets)), map(len, sets), groups, strict=True)
    )


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(3, 0.75, tile_sets=5), SimilarityConfig(2, 1)], ids=str
)
def test_pairs_and_equivalence_classes_match_brute_force(spark, rule):
    sets = [shingles(text, rule.shingle_words) for text in generate_near_duplicates(0)]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    pairs_df, classes_df = find_similar_pairs(
        make_documents_df(spark, generate_near_duplicates(0)), rule
    )
    assert_same_rows(classes_df, enumerate(canonical_ids))
    edges = reference_similar_pairs(sets, rule.threshold)
    assert_same_rows(
        pairs_df, [edge for edge in edges if set(edge[:2]) <= set(canonical_ids)]
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = zip("aabb", [100, 90, 100, 89], strict=True)
    texts = [" ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes]
    result_df = find_similar_groups(
        make_documents_df(spark, texts), SimilarityConfig(1, 0.9)
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3])
    )


def test_signature_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**63, 2_000).astype(np.uint64)
    sets = [np.sort(elements[offset : offset + 1_000]) for offset in range(200)]
    sides = np.full(len(sets), LEFT | RIGHT)
    tile = Tile(
        RaggedArray.from_lengths(np.concatenate(sets), [1_000] * 200),
        sides,
        Fraction(9, 10),
    )
    candidates = set(tile.within_reach(0, np.arange(200)))
    assert set(range(53)) <= candidates <= set(range(60))


def test_large_cluster_avoids_quadratic_tile_expansion(spark, monkeypatch):
    base_text = generate_text(Random(0), 150)
    tile_row_counts = []
    original_tiles = jaccard._SimilarityJoin._tiles

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_tiles", spy_tiles)
    texts = [f"{base_text} {i}" for i in range(3_000)] + [base_text] * 3_000
    result_df = find_similar_groups(
        make_documents_df(spark, texts), SimilarityConfig(tile_sets=30)
    )
    assert collect_rows(result_df.groupBy("component_id").count()) == [(0, 6_000)]
    assert sum(tile_row_counts) < 3 * 3_000


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_rows(),
        (0, make_edge_case_rows()[8][1].upper() + " and more"),
    ]
    docs_df = documents(spark, rows, "key node size row root component_id")
    groups = [1, 2, 3, 4, 5, 5, 5, 5, 0, 7, 0]
    expected = [
        (n, len(shingles(t, 5)), group)
        for (n, t), group in zip(rows, groups, strict=True)
    ]
    assert_same_rows(find_similar_groups(docs_df), expected)
    deduplicated_rows = [
        row for i, row in enumerate(collect_rows(docs_df)) if i not in (5, 7, 8)
    ]
    assert_same_rows(drop_near_duplicates(docs_df), deduplicated_rows)


def test_handles_empty_input(spark):
    assert find_similar_groups(make_documents_df(spark, [])).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 399))]
    edges += [rng.sample(range(400, 700), 2) for _ in range(200)]
    edges_df = create_local_df(
        spark, [sorted(edge)[::-1] for edge in edges], "node long, other long"
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(700, edges))
        if node != root
    ]
    assert_same_rows(connected_components(edges_df), expected)
