import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import gray_index
from riskloom.llm.components import connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicates,
)
from riskloom.llm.tables import stored
from riskloom.session import create_small_df
from tests.llm.corpus import make_documents, apply_random_edits, generate_words


def all_pairs_components(
    fingerprints: dict[int, int], max_distance=4
) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for (a, x), (b, y) in combinations(fingerprints.items(), 2):
        if ((x ^ y) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text, shingles",
    [
        (" \n", []),
        ("One\tÉ\xa0x", ["one É\xa0x"]),
        ("a b c d e", ["a b c d", "b c d e"]),
        ("a a a a a b", ["a a a a", "a a a a", "a a a b"]),
        ("a " * 70_003 + "b", ["a a a a"] * 70_000 + ["a a a b"]),
    ],
    ids=range(5),
)
def test_fingerprint_bits_are_set_by_strict_majority(text, shingles):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    assert compute_fingerprint(text.encode()) % 2**64 == sum(1 << bit for bit in bits)


def test_index_matches_brute_force_when_buckets_span_shards(spark, monkeypatch):
    monkeypatch.setattr(gray_index, "SHARD_ROWS", 9)
    rng, fingerprints = random.Random(3), set()
    for centre in [rng.getrandbits(64) for _ in range(6)]:
        for _ in range(120):
            flipped_bits = sum(
                1 << bit for bit in rng.sample(range(64), rng.randrange(2, 6))
            )
            fingerprints.add((centre ^ flipped_bits) - 2**63)
    nodes_df = create_small_df(
        spark, enumerate(fingerprints), "node BIGINT, fingerprint BIGINT"
    )
    actual = dict(
        connected_components(
            gray_index.find_near_duplicate_edges(nodes_df, 4, stored)
        ).collect()
    )
    expected = all_pairs_components(dict(enumerate(fingerprints)))
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
    assert 200 < len(actual) < len(fingerprints) - 50


@pytest.mark.parametrize(
    "rows, distance", [(10, 0), (10, 4), (10**9, 4), (10**11, 4), (10**11, 9)]
)
def test_near_duplicate_fingerprints_share_a_masked_key_at_any_scale(rows, distance):
    rng = random.Random(0)
    masks = gray_index._build_key_masks(rows, distance)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not flipped_bits & mask for mask in masks)


def test_long_chains_become_one_component(spark):
    shuffled = random.Random(0).sample(range(100, 130), 30)
    edges_df = create_small_df(
        spark, [*pairwise(range(20)), *pairwise(shuffled), (7, 7)], "a INT, b INT"
    )
    expected = dict.fromkeys(range(1, 20), 0) | dict.fromkeys(range(101, 130), 100)
    assert dict(connected_components(edges_df).collect()) == expected


def test_groups_near_duplicates_and_handles_edge_cases(spark, large_data_paths):
    rng = random.Random(4)
    bases = [generate_words(rng, 400) for _ in range(5)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(bases), rng.randrange(9)))
        for _ in range(80)
    ]
    rows = list(enumerate([*texts, None, "", " \n", *["same text"] * 50]))
    expected = all_pairs_components(
        {n: compute_fingerprint((text or "").encode()) for n, text in rows}
    )
    docs_df = make_documents(spark, [*rows, rows[0], (None, texts[0])])
    actual = find_near_duplicates(docs_df).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected | {None: None}
    assert len(actual) == len(rows) + 2
    deduped_df = drop_near_duplicates(
        docs_df.filter("doc_id IS NULL OR doc_id = 0 OR doc_id >= 80")
    )
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [0, 80, 83, None]
    )
