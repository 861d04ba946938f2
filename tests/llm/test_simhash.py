"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

import numpy as np
import pytest

from cellfade.llm.components import connected_components
from cellfade.llm.gray_index import GrayIndex, gray_rank
from cellfade.llm.joins import MAX_BROADCAST_BYTES_KEY
from cellfade.llm.queries import near_duplicates
from cellfade.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows, collect_rows
from tests.support.sessions import settings


def clustered(n: int, n_clusters: int) -> np.ndarray:
    """Generate up to ``n`` distinct fingerprints by flipping a few bits of random cluster centres."""
    rng = np.random.default_rng(1)
    flip_masks = np.packbits(rng.random((n, 64)) < 0.04).view(np.uint64)
    return rng.permutation(
        np.unique(
            rng.choice(rng.integers(0, 2**64, n_clusters, np.uint64), n) ^ flip_masks
        )
    )


def test_groups_match_reference_on_sample_data(spark, sample, documents):
    fingerprints = {doc_id: corpus.simhash(text) for doc_id, text in documents}
    roots = corpus.components(fingerprints, corpus.close_pairs(fingerprints))
    assert len(set(roots.values())) < len(roots)
    assert_rows(
        near_duplicates(spark, str(sample)),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
            for doc_id in fingerprints
        ],
    )


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(1, 2400).split()
    rows = [(k, " ".join(words[4 * k : 4 * k + 2000])) for k in range(100)]
    fingerprints = {doc_id: corpus.simhash(text) for doc_id, text in rows}
    roots = corpus.components(fingerprints, corpus.close_pairs(fingerprints))
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )
    assert_rows(
        near_duplicate_groups(table(spark, rows)).drop("fingerprint"), roots.items()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = corpus.edge_case_texts()
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (None, texts[5] + " more"),
        (None, "alone"),
        (-1, "X"),
    ]
    docs = corpus.with_clashing_columns(
        table(spark, rows), "fingerprint", "component_id"
    )
    roots = [0, 0, 0, -1, 4, 5, 6, 7, 5, 5, None, -1]
    signed_fingerprints = [
        (corpus.simhash(text) + 2**63) % 2**64 - 2**63 for _, text in rows
    ]
    assert_rows(
        near_duplicate_groups(docs),
        zip((doc_id for doc_id, _ in rows), signed_fingerprints, roots),
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, -1, 4, 5, 6, 7, None, None)],
    )
    assert deduplicated_df.columns == docs.columns


def test_neighbours_in_gray_order_differ_in_one_bit():
    values = np.arange(256, dtype=np.uint64) << 56
    ordered = values[np.argsort(gray_rank(values))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_gray_index_pairs_match_brute_force_within_each_bucket(distance):
    fingerprints = clustered(2500, 3)
    index = GrayIndex(fingerprints, np.array([1, 2, 17, len(fingerprints) - 20]))
    within_distance = (
        np.bitwise_count(index.fingerprints[:, None] ^ index.fingerprints) <= distance
    )
    expected = np.argwhere(
        np.triu(within_distance & (index.buckets[:, None] == index.buckets), 1)
    ).tolist()
    assert (
        sorted(
            list(pair) for batch in index.close_pairs(distance) for pair in zip(*batch)
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_splitting_oversized_buckets_preserves_components(spark, broadcast_bytes):
    fingerprints = clustered(500, 2).view(np.int64).tolist()
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: broadcast_bytes}):
        edges = collect_rows(
            link_fingerprints(
                table(spark, zip(fingerprints), "fingerprint bigint"),
                distance=3,
                bucket_size=50,
            )
        )
    reference_edges = corpus.close_pairs(dict(zip(fingerprints, fingerprints)))
    assert corpus.components(fingerprints, edges) == corpus.components(
        fingerprints, reference_edges
    )
    assert len(edges) < len(reference_edges)


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(100, 900)),
        (-7, -7),
        (100, 5000),
    ]
    roots = corpus.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table(spark, [*edges, (None, 3)], "a bigint, b bigint")
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_handles_skew_from_exact_duplicates(spark):
    docs = table(spark, [(k, generate_text(k if k % 3 else 0, 30)) for k in range(600)])
    assert_rows(
        near_duplicate_groups(docs).drop("fingerprint"),
        [(k, k if k % 3 else 0) for k in range(600)],
    )


def test_empty_input(spark):
    assert_rows(drop_near_duplicates(table(spark, [])), [])
