import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from lendscope.llm import hamming, queries
from lendscope.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    bit_matrix,
    cheapest_partitions,
    group_correlated_bits,
    histograms,
)
from lendscope.llm.simhash import group_near_duplicates
from lendscope.sources.literals import create_literal_df
from tests.llm.corpora import edge_case_rows, table, drop_null_ids
from tests.support import to_multiset, read_table_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_components(fingerprints, edges)


def reference_simhash_dedup(rows):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in drop_null_ids(rows)
    ]
    components = group_by_hamming_distance([fp for _, fp in fingerprints], 4)
    return Counter(
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in fingerprints
    )


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        alloc for alloc in product(range(-1, 5), repeat=3) if sum(alloc) == 4 - 3 + 1
    ]
    for query_costs, actual in zip(
        costs.transpose(2, 0, 1), allocate_thresholds(costs).T
    ):
        assert tuple(actual) == min(
            valid_allocations,
            key=lambda alloc: query_costs[range(3), np.add(alloc, 1)].sum(),
        )


def test_correlated_bits_are_grouped_into_one_unprobed_partition():
    rng = np.random.default_rng(1)
    correlated_bits = list(range(0, 64, 3))
    bits = rng.integers(2, size=(50_000, 64), dtype=np.uint8)
    bits[:, correlated_bits] = bits[:, [0]]
    groups = group_correlated_bits(bits.T.astype(float) @ bits, len(bits), 3)
    assert sorted(groups[0]) == correlated_bits
    assert sorted(bit for group in groups for bit in group) == list(range(64))
    fingerprints = np.packbits(bits, bitorder="little").view(np.int64)
    planner = ProbePlanner(groups, histograms(bit_matrix(fingerprints), groups), 4)
    assert set(planner.thresholds(fingerprints[:100])[0]) == {-1}


def test_large_corpora_use_fewer_bit_partitions_to_limit_false_positives():
    corpus_sizes = [0, 10**6, 10**8, 10**9, 10**11]
    assert [cheapest_partitions(size, 4) for size in corpus_sizes] == [3, 3, 3, 2, 2]


@pytest.mark.parametrize(("distance", "partitions"), [(4, 3), (4, 2), (3, 2), (2, 5)])
def test_spanning_links_match_brute_force_components(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(hamming, "TILE_SIDE", 16)
    monkeypatch.setattr(hamming, "SHARD_KEYS", 40)
    monkeypatch.setattr(hamming, "SHARD_PROBES", 150)
    rng = random.Random(distance)

    def flip_random_bits(fp, num_flips, bit_width=64):
        return fp ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(1, distance + 2))
        )
    fingerprints += [
        flip_random_bits(fingerprints[0], 6, bit_width=20) for _ in range(400)
    ]
    fingerprints = {fp - (fp >> 63 << 64) for fp in fingerprints}
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    edges = to_multiset(
        hamming.spanning_links(fingerprints_df, len(fingerprints), distance, partitions)
    )
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_inputs_match_reference(spark, rows):
    actual = to_multiset(
        group_near_duplicates(table(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    unsigned = Counter(
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in actual.elements()
    )
    assert unsigned == reference_simhash_dedup(rows)


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == Counter(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_simhash_dedup(rows)
    )
