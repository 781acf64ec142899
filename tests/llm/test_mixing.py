from collections import Counter, defaultdict

import pytest

from joblens.llm import mixing
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words
from tests.support import read_rows

# The second and third sources are too small for their weights, so their targets are capped.
SOURCES = ["big"] * 200 + ["dwarf"] * 2 + ["few"] * 25 + ["many"] * 90
DOCUMENT_ROWS = [
    (n, " ".join(generate_words(n, 20 + n * 7 % 400)), source)
    for n, source in enumerate(SOURCES)
]


def count_words(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_meet_capped_targets_overall_and_per_window(corpus):
    rows = set(DOCUMENT_ROWS + EDGE_CASE_ROWS)
    sizes, targets = compute_redistributed_targets(rows)
    mix = mixing.plan_mix(
        corpus(DOCUMENT_ROWS + EDGE_CASE_ROWS), (1, 2, 3), block_words=20
    )

    planned_rows = mix.documents.collect()
    sampled_words = Counter()
    assert Counter((row.document.doc_id, row.size) for row in planned_rows) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for row in planned_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / row.source_size
        assert row.taken <= min(3, epochs // 1 + 1) * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)

    slot_words = defaultdict(Counter)
    for segment in mix.schedule.collect():
        slot_words[segment.slot][segment.source] += segment.n_words
    assert all(
        len(counts) == 1 and counts.total() <= 20 for counts in slot_words.values()
    )
    for start in (0, 777, 3000):
        window_words = sum(
            (slot_words[slot] for slot in range(start, start + 500)), Counter()
        )
        for source, target in targets.items():
            assert window_words[source] == pytest.approx(
                500 * 20 * target / sizes.total(), abs=5 * 20
            )


def test_schedule_matches_reference_with_skewed_source_sizes(corpus):
    rows = [(n, "word " * (500 + n), "large") for n in range(400)]
    rows += [(1000 + n, "word " * 20, f"tiny{n}") for n in range(300)]
    _, targets = compute_redistributed_targets(rows)
    target_words = {source: round(targets[source]) for source in sorted(targets)}
    blocks = [
        (source, min(1024, total - start))
        for source, total in target_words.items()
        for start in range(0, total, 1024)
    ]
    slot_order = sorted(
        range(len(blocks)), key=lambda slot: (slot + 1) * mixing.GOLDEN_FRACTION % 1
    )
    assignments = sorted(
        (source, slot) for (source, _), slot in zip(blocks, slot_order)
    )

    mix = mixing.plan_mix(corpus(rows), (1, 2, 3))
    slot_words = Counter()
    sampled_words = Counter()
    for segment in mix.schedule.collect():
        slot_words[segment.source, segment.slot] += segment.n_words
    assert slot_words == {
        assignment: size for assignment, (_, size) in zip(assignments, blocks)
    }
    for row in mix.documents.collect():
        sampled_words[row.source] += row.taken
    assert sampled_words == target_words and sampled_words["tiny7"] == 60


def test_report_meets_source_targets_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(data_dir, "documents")
    ]
    sizes, targets = compute_redistributed_targets(rows)
    report = mixing.mix_report(spark, str(data_dir)).collect()
    sampled_words = Counter()
    assert Counter(
        (row.doc_id, row.size, row.source_size) for row in report
    ) == Counter(
        (doc_id, count_words(text), sizes[source]) for doc_id, text, source in rows
    )
    for row in report:
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_empty_table(corpus):
    mix = mixing.plan_mix(corpus([]), (1, 2, 3))
    assert mix.documents.collect() == mix.schedule.collect() == []


def test_mix_keeps_whole_documents_and_is_independent_of_partitioning(corpus):
    documents_df = corpus(DOCUMENT_ROWS + EDGE_CASE_ROWS)
    weights = {"big": 1, "few": 1, None: 0}
    mixes = [
        mixing.apply_mix(df, mixing.plan_mix(df, weights, share=0.2)).collect()
        for df in (documents_df, documents_df.repartition(3))
    ]
    assert mixes[0] == mixes[1]
    assert list(mixes[0][0].asDict()) == documents_df.columns
    assert {(row.doc_id, row.text, row.source) for row in mixes[0]} <= set(
        DOCUMENT_ROWS
    )
    words_by_source = Counter()
    for row in mixes[0]:
        words_by_source[row.source] += count_words(row.text)
    target_words = 0.1 * sum(
        count_words(text) for _, text, _ in set(DOCUMENT_ROWS + EDGE_CASE_ROWS)
    )
    assert words_by_source == pytest.approx(
        {"big": target_words, "few": target_words}, abs=220
    )


def test_blank_texts_produce_empty_mix(corpus):
    mix = mixing.plan_mix(corpus(EDGE_CASE_ROWS[:3]), (1, 2, 3))
    assert [(row.target, row.taken) for row in mix.documents.collect()] == [(0, 0)] * 3


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="weights"):
        mixing.plan_mix(corpus([]), (1, -1))
