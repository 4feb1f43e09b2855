import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forecourt.llm.components import connected_components, reduce_to_star_edges
from forecourt.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def reference_fingerprint(text):
    words = re.findall(
        r"\S+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), re.ASCII
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(3, 512), (3, 48), (1, 512), (6, 512)]
)
def test_linked_components_match_all_pairs_comparison(spark, distance, shard_rows):
    rng = random.Random(distance)

    def flip_random_bits(centre, max_flips):
        return to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips)))
        )

    dense_cluster = {flip_random_bits(0, distance + 2) for _ in range(500)}
    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = (
        dense_cluster
        | {to_signed_int64(c) for c in centres}
        | {flip_random_bits(c, distance + 1) for c in centres}
    )
    df = make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    edges = link_fingerprints(df, distance, shard_rows).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_connected_components_of_chain_star_and_pairs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 400)]
        + [(-1, -2), (-2, -1), (-3, -4)]
    )
    nodes = {node for edge in edges for node in edge}
    labels = connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 4
    assert find_connected_components(nodes, labels) == find_connected_components(
        nodes, edges
    )


def test_star_edges_link_each_node_to_component_minimum():
    src, dst = np.random.default_rng(0).integers(-200, 200, (2, 300))
    groups = find_connected_components({*src, *dst}, zip(src, dst))
    assert set(zip(*reduce_to_star_edges(src, dst))) == {
        (min(g), node) for node, g in groups.items() if node != min(g)
    }


def test_near_duplicate_groups_match_brute_force(spark):
    words = generate_text("original", 700).split()
    edited_rows = [
        (100 + n, " ".join(words[: 17 * n] + ["CHANGED"] + words[17 * n + 1 :]))
        for n in range(40)
    ]
    rows = (
        EDGE_CASE_ROWS
        + edited_rows
        + [(200 + n, "Two  WORDS" if n else "two words") for n in range(30)]
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 3)
    )

    def min_doc_id(group):
        return min(
            (
                n
                for (n, _), f in zip(rows, fingerprints)
                if f in group and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f, min_doc_id(groups[f])) for (doc_id, _), f in zip(rows, fingerprints)
    ]
    assert max(map(len, groups.values())) > 5
    actual = near_duplicate_groups(
        with_extra_columns(documents(spark, rows), "fingerprint", "document")
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        make_df(spark, "a bigint, b bigint, c bigint", expected)
    )


def test_dedup_keeps_one_row_per_group_and_shuffles_text_once(spark):
    docs = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "document", "leader")
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns
        and get_physical_plan(deduplicated).count("Exchange hashpartitioning") == 2
    )
    assert [n for (n,) in collect_sorted_tuples(deduplicated.select("doc_id"))] == [
        None,
        -7,
        1,
        4,
        5,
        5,
        8,
        9,
        2**63 - 1,
    ]
    assert_extra_columns_preserved(deduplicated, "document", "leader")


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
