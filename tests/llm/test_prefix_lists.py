"""Test that prefix lists cover every similar pair and stay short when many sets share boilerplate."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from joblens.llm import prefix_lists
from tests.llm.test_near_duplicates import are_near_duplicates


def make_boilerplate_shingle_sets(
    num_sets, num_passages=40, passages_per_set=10, passage_length=30
):
    """Build shingle sets from boilerplate passages, with four rarer shingles at each passage boundary."""
    rng, shingle_sets = random.Random(3), []
    for _ in range(num_sets):
        passage_ids = rng.sample(range(num_passages), passages_per_set)
        boundary_ids = (
            a * num_passages + b for a, b in zip(passage_ids, passage_ids[1:])
        )
        boundary_shingles = {
            -4 * boundary_id - n - 1 for boundary_id in boundary_ids for n in range(4)
        }
        shingle_sets.append(
            frozenset(
                boundary_shingles
                | {
                    p * passage_length + n
                    for p in passage_ids
                    for n in range(passage_length)
                }
            )
        )
    return shingle_sets


def collect_contested_prefix_lists(spark, shingle_sets):
    """Return the entries of each contested prefix list, assuming no sets are connected yet."""
    rows = [
        {"node": n, "size": len(shingles), "shingles": list(shingles)}
        for n, shingles in enumerate(shingle_sets)
    ]
    prefix_index = prefix_lists.PrefixLists(
        spark.createDataFrame(pa.Table.from_pylist(rows)), 80
    )
    empty_labels_df = spark.createDataFrame([], "node long, label long")
    entries_by_list = defaultdict(list)
    for entry in prefix_index.contested(empty_labels_df).toArrow().to_pylist():
        entries_by_list[entry["list"]].append(entry)
    return list(entries_by_list.values())


def test_shared_passage_produces_single_list(spark):
    passage = frozenset(range(500))
    (entries,) = collect_contested_prefix_lists(
        spark, [passage | {-n} for n in range(1, 6)]
    )
    assert {entry["node"]: entry["rest"] for entry in entries} == dict.fromkeys(
        range(5), 500
    )


@pytest.mark.parametrize(
    "lookahead", [2, 16], ids=["some_entries_stay", "all_entries_move"]
)
def test_similar_pairs_remain_candidates_after_splits(spark, monkeypatch, lookahead):
    monkeypatch.setattr(prefix_lists, "CROWDED_ENTRIES", 12)
    monkeypatch.setattr(prefix_lists, "ENTRY_COST", 1)
    monkeypatch.setattr(prefix_lists, "LOOKAHEAD", lookahead)
    rng = random.Random(5)
    passages = [{100 * n + k for k in range(rng.randrange(1, 20))} for n in range(24)]
    shingle_sets = [
        frozenset().union(*rng.sample(passages, rng.randrange(1, 9)))
        for _ in range(500)
    ]
    shingle_sets += [shingles | rng.choice(passages) for shingles in shingle_sets[:150]]
    shingle_sets = list(dict.fromkeys(shingle_sets))

    posting_lists = collect_contested_prefix_lists(spark, shingle_sets)
    assert len(posting_lists) > 2 * len(passages)
    assert (lookahead == 16) or any(
        entry["label"] < 0 for entries in posting_lists for entry in entries
    )
    candidate_pairs = {
        frozenset([a["node"], b["node"]])
        for entries in posting_lists
        for a, b in combinations(entries, 2)
        if a["label"] != b["label"]
        and min(a["rest"], b["rest"])
        >= len(shingle_sets[a["node"]] & shingle_sets[b["node"]])
    }
    all_pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = {
        frozenset([a, b])
        for a, b in all_pairs
        if are_near_duplicates(shingle_sets[a], shingle_sets[b])
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs


def test_list_size_is_bounded_when_each_passage_is_in_a_quarter_of_sets(spark):
    posting_lists = collect_contested_prefix_lists(
        spark, make_boilerplate_shingle_sets(4000)
    )
    assert max(map(len, posting_lists)) <= 2 * prefix_lists.CROWDED_ENTRIES
