import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from plumecast.llm import jobs
from plumecast.llm.components import connected_components
from plumecast.llm.hamming import choose_best_split, find_hamming_edges, split_bits
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    words,
    write_corpus,
)


def reference_simhash(text: str | None) -> int:
    tokens = words(text)
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def pairs_within_hamming_distance(
    fingerprints: list[tuple[int, int]], distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if a < b and (x ^ y).bit_count() <= distance
    ]


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    tokens = generate_text(5, 400).split()
    rows = EDGE_CASE_ROWS + [
        (100 - step, " ".join(tokens[3 * step : 300 + 3 * step]).upper())
        for step in range(30)
    ]
    rows.append((200, LONG_TEXT))
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in set(rows)
        if doc_id is not None
    ]
    labels = smallest_reachable(
        dict(fingerprints), pairs_within_hamming_distance(fingerprints, 4)
    )
    assert labels[12] == labels[7] == 3 and len(set(labels.values())) < len(labels) - 15

    result = jobs.near_duplicates(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(result) == sort_rows(
        (doc_id, f"{value:016x}", labels[doc_id]) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "segments", "tile_side"),
    [(4, 2, 256), (4, 3, 256), (4, 5, 2), (7, None, 2)],
)
def test_hamming_components_match_brute_force_for_any_bit_split(
    spark, distance, segments, tile_side
):
    rng, values = random.Random(distance), set()
    for _ in range(150):
        base = rng.getrandbits(64)
        values |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            ),
        }
    # Add skew with many fingerprints that differ only in their low-order bits.
    values |= {2**63 + rng.getrandbits(20 + distance) for _ in range(500)}
    fingerprints = list(enumerate(values))
    nodes = pa.table(
        {
            "node": range(len(values)),
            "fingerprint": np.array(list(values), np.uint64).view(np.int64),
        }
    )

    edges = find_hamming_edges(
        spark.createDataFrame(nodes), distance, segments, tile_side
    ).collect()
    assert smallest_reachable(dict(fingerprints), edges) == smallest_reachable(
        dict(fingerprints), pairs_within_hamming_distance(fingerprints, distance)
    )


def test_segments_widen_with_corpus_size_and_cover_hamming_distance():
    assert [
        len(choose_best_split(count, 4)) for count in (10**4, 10**8, 10**11)
    ] == [4, 3, 2]
    for num_segments in range(2, 9):
        for distance in range(12):
            assert (
                sum(
                    segment.radius + 1 for segment in split_bits(num_segments, distance)
                )
                == distance + 1
            )


@pytest.mark.parametrize("fingerprints", [10**4, 10**9, 10**12])
def test_five_routes_probe_each_hamming_ball_exactly_once_at_any_scale(fingerprints):
    segments = choose_best_split(fingerprints, 4)
    assert sum(len(list(segment.routes())) for segment in segments) == 5
    for segment in segments:
        flips = [
            flip
            for route in segment.routes()
            for flip in route.flips
            if not flip & route.piece
        ]
        assert len(flips) == len(set(flips)) == segment.ball_size()


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(20)]
        + [(999, node) for node in range(100, 400)]
        + [(50, 50)]
    )
    table = pa.table(dict(zip(["node", "other"], zip(*edges))))
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = dict(connected_components(spark.createDataFrame(table)).collect())
    assert actual == {node: label for node, label in expected.items() if node != label}


def test_node_with_more_parents_than_salt_buckets_forms_one_component(spark):
    edges = spark.range(1, 10_000).selectExpr("10000L AS node", "id AS other")
    actual = connected_components(edges).collect()
    assert sorted(actual) == [(node, 1) for node in range(2, 10_001)]
