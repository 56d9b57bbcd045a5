"""Tests for near-duplicate detection, checked against Spark's XXH64 and brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from farepick.llm.components import connected_components
from farepick.llm.pigeonring import SegmentRing, find_hamming_edges
from farepick.llm.queries import read_table, simhash_groups
from farepick.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    by_id,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)


def connected_component_labels(
    node_ids: list[int], fingerprints: list[int], max_distance: int
) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(node_ids)
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def test_simhash_is_bitwise_majority_of_shingle_hashes(spark):
    cases = {
        "One": ["one"],
        " ÉA\tb\x0b": ["Éa b"],
        "a b c\r\nd e": ["a b c d", "b c d e"],
        "a a a a a b c": ["a a a"] * 3 + ["a a b", "a b c"],
    }
    for text, shingles in cases.items():
        hashes = [
            row[0]
            for row in documents(spark, shingles).selectExpr("xxhash64(text)").collect()
        ]
        expected = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        assert compute_simhash(text.encode()) % 2**64 == expected


@pytest.mark.parametrize(
    "ring",
    [SegmentRing(64, 2), SegmentRing(39, 2), SegmentRing(17, 3), SegmentRing(4, 2)],
)
def test_every_pair_at_max_distance_has_a_prefix_viable_chain(ring):
    def chain_distance(bits: tuple[int, ...], start: int, length: int) -> int:
        return sum(
            (bit - ring.edge(start)) % ring.n_bits < ring.chain_bits(start, length)
            for bit in bits
        )

    lengths = range(1, ring.n_segments + 1)
    for bits in combinations(range(ring.n_bits), ring.max_distance):
        assert any(
            all(chain_distance(bits, start - 1, n) <= ring.budget(n) for n in lengths)
            for start in lengths
        )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 512), (1, 512), (2, 512), (2, 20), (3, 150)]
)
def test_hamming_edge_components_match_brute_force(spark, max_distance, bucket_limit):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [2**64 - 1, *range(60)]
    while len(fingerprints) < 900:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    edges_df = find_hamming_edges(
        table(spark, zip(fingerprints), "fingerprint long"), max_distance, bucket_limit
    )
    roots = dict(connected_components(edges_df).collect())
    assert [
        roots.get(value, value) for value in fingerprints
    ] == connected_component_labels(fingerprints, fingerprints, max_distance)


def test_connected_components_on_path_and_star_graphs_without_broadcasts(
    spark, no_broadcasts
):
    path = random.Random(5).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (5_000, leaf) for leaf in range(1_000, 3_000)
    ]
    roots = dict(
        connected_components(table(spark, edges, "high long, low long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(1_001, 3_000), 5_000], 1_000
    )


def test_simhash_groups_match_brute_force(spark, data_dir):
    rows = by_id(read_table(spark, data_dir, "documents"))
    actual = by_id(simhash_groups(spark, data_dir))
    doc_ids = [row["doc_id"] for row in rows]
    fingerprints = [compute_simhash(row["text"].encode()) % 2**64 for row in rows]
    assert [row["fingerprint"] for row in actual] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in actual] == connected_component_labels(
        doc_ids, fingerprints, 2
    )


def test_deduplication_handles_edge_cases(spark, no_broadcasts):
    long_text = " ".join(random_words(6, 150_000))
    rows = [
        (1, None),
        (2, " \n"),
        (3, long_text + " more"),
        (4, long_text),
        (5, "a b"),
        (5, "a b"),
        (5, "A  B"),
    ]
    rows += [
        (6, "one text"),
        (6, "another text"),
        (None, "a b"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    corpus_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"),
        "fingerprint",
        "identity",
        "place",
    )

    groups = by_id(find_near_duplicate_groups(corpus_df))
    assert [row["component_id"] for row in groups[:9]] == [
        1,
        1,
        3,
        3,
        5,
        5,
        5,
        6,
        6,
    ] and groups[0]["fingerprint"] == 0
    assert {(row["component_id"], row["group_size"]) for row in groups[9:]} == {
        (5, 4),
        (None, 2),
    }
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert [row["doc_id"] for row in by_id(deduplicated_df)] == [
        1,
        3,
        5,
        6,
        6,
        None,
    ] and deduplicated_df.dtypes == corpus_df.dtypes
    assert find_near_duplicate_groups(corpus_df.limit(0)).collect() == []
