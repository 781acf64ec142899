import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from joblens.llm import simhash
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words
from tests.support import read_rows, collect_sorted_tuples
from tests.test_query_plans import get_query_plan


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components_brute_force(rows, max_distance=3):
    """Cluster (doc_id, unsigned fingerprint) rows into a Counter of (doc_id, fingerprint, min id, component size)."""
    unvisited, labeled_rows = {fingerprint for _, fingerprint in rows}, []
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbors = {
                other
                for other in unvisited
                if (current ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        members = [row for row in rows if row[1] in set(component)]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        labeled_rows += [(*member, min_doc_id, len(members)) for member in members]
    return Counter(labeled_rows)


def count_unsigned_rows(rows):
    return Counter(
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in rows
    )


def generate_skewed_fingerprints(count):
    """Generate random fingerprints, chains of near neighbors, and a dense cluster that varies in only 14 bits."""
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 4)]
    while len(fingerprints) < count // 2:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    cluster_center = rng.getrandbits(64)
    varying_bits = range(7, 63, 4)
    while len(fingerprints) < count:
        fingerprints.append(
            cluster_center ^ sum(rng.getrandbits(1) << bit for bit in varying_bits)
        )
    return fingerprints


def create_fingerprint_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(
        list(enumerate(signed)), "doc_id long, fingerprint long"
    )


def test_connected_components_match_brute_force(corpus):
    words = generate_words(1, 600)
    rows = [(n, " ".join(words[: 600 - 4 * n]), "a") for n in range(40)]
    rows += [
        (50, " ".join(words).upper(), "b"),
        (51, "two words", "b"),
        (52, "a b c d", "b"),
    ]
    rows += EDGE_CASE_ROWS
    result_df = simhash.find_simhash_duplicates(corpus(rows))
    expected = find_components_brute_force(
        [(row[0], compute_reference_fingerprint(row[1])) for row in rows]
    )
    assert count_unsigned_rows(collect_sorted_tuples(result_df)) == expected
    assert (9002, 0, 9001, 4) in expected


@pytest.mark.parametrize(("max_distance", "partitions"), [(3, 2), (5, 3), (0, 1)])
def test_components_match_brute_force_with_skewed_fingerprints(
    spark, monkeypatch, max_distance, partitions
):
    monkeypatch.setattr(simhash, "BAND_MEMBERS", 40)
    monkeypatch.setattr(simhash, "PROBE_COST", 0.01)
    fingerprints = generate_skewed_fingerprints(600)
    fingerprint_df = create_fingerprint_df(spark, fingerprints)
    result_df = fingerprint_df.join(
        simhash.find_hamming_components(fingerprint_df, max_distance, partitions),
        "fingerprint",
    )
    assert count_unsigned_rows(
        collect_sorted_tuples(
            result_df, "doc_id", "fingerprint", "component_id", "component_size"
        )
    ) == find_components_brute_force(list(enumerate(fingerprints)), max_distance)


def test_dense_cluster_probes_selective_partition_and_others_probe_evenly(spark):
    fingerprints = list(dict.fromkeys(generate_skewed_fingerprints(200_000)))
    bit_stats = simhash.compute_bit_statistics(
        create_fingerprint_df(spark, fingerprints), len(fingerprints), partitions=2
    )
    assert set(range(7, 63, 4)) <= set(bit_stats.partitions[1])
    costs = bit_stats.cost_model(3)(
        np.array([fingerprints[0], fingerprints[-1]], np.uint64).view(np.int64)
    )
    random_costs, cluster_costs = costs[:, 1].T - simhash.PROBE_COST
    assert random_costs.max() < 1 and cluster_costs[0] > 20 * cluster_costs[1]
    costs[:, 1:, 1] += 200_000 * np.array([[1], [0]])
    assert simhash.allocate_thresholds(costs).T.tolist() == [[1, 1], [-1, 3]]


def test_neither_probes_nor_index_are_broadcast(spark):
    distinct_df = (
        create_fingerprint_df(spark, generate_skewed_fingerprints(200))
        .select("fingerprint")
        .distinct()
    )
    edges_df = simhash._links(
        distinct_df, simhash.compute_bit_statistics(distinct_df, 200, partitions=2), 3
    )
    assert edges_df.collect()
    assert set(re.findall(r"(\w+Join) Inner", get_query_plan(edges_df))) == {
        "SortMergeJoin"
    }


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    thresholds = simhash.allocate_thresholds(costs)
    assert ((thresholds + 1).sum(axis=0) == 4).all()
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query in range(50):
        min_cost = min(
            costs[range(3), allocation, query].sum() for allocation in valid_allocations
        )
        assert costs[range(3), thresholds[:, query] + 1, query].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64)).astype(float)
    bits[:, 1::4] = bits[:, [1]]
    groups = simhash.group_correlated_bits(bits.T @ bits / 2000, partitions=2)
    assert sorted(groups[0] + groups[1]) == list(range(64))
    assert any(set(range(1, 64, 4)) <= set(group) for group in groups)


def test_report_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    documents = read_rows(data_dir, "documents")
    rows = [
        (row["doc_id"], compute_reference_fingerprint(row["text"])) for row in documents
    ]
    expected = [
        (row[0], f"{row[1]:016x}", *row[2:])
        for row in find_components_brute_force(rows)
    ]
    assert Counter(
        collect_sorted_tuples(simhash.simhash_report(spark, str(data_dir)))
    ) == Counter(expected)


def test_empty_table(corpus):
    assert simhash.find_simhash_duplicates(corpus([])).collect() == []
