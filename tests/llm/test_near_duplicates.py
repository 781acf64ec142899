import random
from collections import Counter
from itertools import combinations

import pytest

from joblens.llm import near_duplicates
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words
from tests.support import read_rows


def build_shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def are_near_duplicates(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    # Clusters in which each text is an edit of an earlier one, so matches form transitive chains.
    for cluster_id in range(12):
        members = [generate_words(cluster_id, rng.randrange(40, 160))]
        for _ in range(12):
            edited = list(rng.choice(members))
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = generate_words(rng.random(), 1)[0]
            members.append(edited)
        texts += map(" ".join, members)
    # Boilerplate shared by many otherwise different documents.
    texts += [
        " ".join(generate_words(50, 60) + generate_words(100 + n, n))
        for n in range(5, 40)
    ]
    # Threshold boundary: sharing 80 of 100 shingles is a match, sharing 79 is not.
    texts += [
        " ".join(generate_words(seed, n))
        for seed, n in [(60, 104), (60, 84), (61, 104), (61, 83)]
    ]
    texts += ["Two Words", "two\twords\n", "two words more", "ÄB cd", "äb cd"]
    rng.shuffle(texts)
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)] + EDGE_CASE_ROWS


def test_connected_components_match_brute_force(corpus, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_NODES", 4)
    shingle_sets = [build_shingles(text) for _, text, _ in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if are_near_duplicates(shingle_sets[left], shingle_sets[right]):
            merged = groups[left] | groups[right]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    expected = Counter(
        (
            doc_id,
            len(shingles),
            min((rows[i][0] for i in group if rows[i][0] is not None), default=None),
            len(group),
        )
        for (doc_id, _, _), shingles, group in zip(
            rows, shingle_sets, groups, strict=True
        )
    )
    result_df = near_duplicates.find_near_duplicates(corpus(rows)).drop("text_hash")
    assert Counter(map(tuple, result_df.collect())) == expected


def test_report_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    shingle_sets = {
        row["doc_id"]: build_shingles(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if not shingle_sets[a].isdisjoint(shingle_sets[b]) and are_near_duplicates(
            shingle_sets[a], shingle_sets[b]
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                n: min_label if label == max_label else label
                for n, label in labels.items()
            }
    assert len(set(labels.values())) < len(labels)

    report_df = near_duplicates.near_duplicate_report(spark, str(data_dir))
    assert sorted(
        map(tuple, report_df.select("doc_id", "n_shingles", "component_id").collect())
    ) == [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def test_jaccard_join_returns_all_edges_between_distinct_shingle_sets(corpus, rows):
    node_ids = {}
    for doc_id, text, _ in rows:
        node_ids.setdefault(build_shingles(text), doc_id)
    expected = [
        (
            node_ids[left],
            node_ids[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(node_ids, 2)
        if are_near_duplicates(left, right)
    ]
    edges_df, membership_df = near_duplicates.jaccard_join(corpus(rows))
    assert sorted(map(tuple, edges_df.collect())) == sorted(expected)
    assert Counter(map(tuple, membership_df.collect())) == Counter(
        (doc_id, node_ids[build_shingles(text)] if build_shingles(text) else doc_id)
        for doc_id, text, _ in rows
    )


def test_keeps_one_document_per_component_and_preserves_columns(corpus):
    words = generate_words(1, 100)
    duplicate_rows = [
        (2, " ".join(words), "a"),
        (1, " ".join(words[:-1]), "b"),
        (3, " ".join(words), "a"),
    ]
    documents_df = corpus(duplicate_rows + EDGE_CASE_ROWS)
    deduplicated_df = near_duplicates.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 9001, 9002, 9003, 9004, 9005, 9006, None, None]
    )


def test_rejects_invalid_threshold(corpus):
    with pytest.raises(ValueError, match="percent"):
        near_duplicates.find_near_duplicates(corpus([]), percent=0)


def test_long_boilerplate_texts_produce_few_candidate_pairs(corpus, monkeypatch):
    rng = random.Random(2)
    boilerplate = [generate_words(seed, 400) for seed in range(40)]
    texts = [
        [word for passage in rng.sample(boilerplate, 10) for word in passage]
        for _ in range(120)
    ]
    texts += [
        words[:3500] + generate_words(n, 100) for n, words in enumerate(texts[:5], 100)
    ]
    shingle_sets = [build_shingles(" ".join(words)) for words in texts]
    candidate_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    documents_df = corpus(
        [(n, " ".join(words), "web") for n, words in enumerate(texts)]
    )
    edges_df, _ = near_duplicates.jaccard_join(documents_df)
    expected = {
        (a, b)
        for a, b in combinations(range(125), 2)
        if are_near_duplicates(shingle_sets[a], shingle_sets[b])
    }
    assert {(row.left_id, row.right_id) for row in edges_df.collect()} == expected
    assert 5 <= len(expected) <= candidate_counts[0] <= len(expected) + 10


def test_empty_table(corpus):
    assert near_duplicates.find_near_duplicates(corpus([])).collect() == []
