import random
from collections import Counter
from hashlib import sha256

import pytest

from joblens.llm import periodic_runs
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words
from tests.support import collect_sorted_tuples


def find_runs_brute_force(words, min_length=24, min_exponent=3):
    """Return (start, length, period) runs by trying every period, keeping the smallest for each span."""
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, min_exponent * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs_reference(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def generate_repetitive_words(rng, length):
    """Generate a word sequence with a small vocabulary and nested repeats."""
    words = []
    while len(words) < length:
        words += rng.choices("abc", k=rng.randint(1, 3))
        words += words[-rng.randint(1, len(words)) :] * rng.randint(0, 4)
    return words[:length]


@pytest.mark.parametrize(
    ("min_length", "min_exponent"), [(24, 3), (1, 2), (7, 2), (10, 4)]
)
def test_runs_match_brute_force(monkeypatch, min_length, min_exponent):
    monkeypatch.setattr(periodic_runs, "CHUNK_POSITIONS", 3)
    rng = random.Random(min_length)
    fibonacci_words = ["a", "ab"]
    while len(fibonacci_words[-1]) < 300:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    texts = [generate_repetitive_words(rng, rng.randint(0, 150)) for _ in range(400)]
    for words in [*texts, *map(list, fibonacci_words)]:
        actual = periodic_runs.find_runs_in_words(words, min_length, min_exponent)
        assert actual == find_runs_brute_force(words, min_length, min_exponent)


def test_finds_all_runs_in_very_long_text():
    words = [word for n in range(1500) for word in [f"x{n}", *["a"] * (24 + n % 150)]]
    runs = periodic_runs.find_runs_in_words(words)
    assert [(length, period) for _, length, period in runs] == [
        (24 + n % 150, 1) for n in range(1500)
    ]


def test_collapses_runs_and_handles_edge_case_rows(corpus):
    rng = random.Random(0)
    rows = [
        (n, "\t ".join(generate_repetitive_words(rng, 120)), "a") for n in range(30)
    ]
    rows += [
        (40, " ".join(generate_words(1, 8) * 3), "a"),
        (41, " ".join((generate_words(1, 8) * 3)[1:]), "a"),
    ]
    rows += [
        (42, "é É " * 24, "a"),
        (43, "ha Ha " * 6 + "ha " * 12, "a"),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = find_runs_brute_force(words) if len(set(words)) < 1000 else []
        collapsed_words = collapse_runs_reference(words, runs)
        collapsed_text = b" ".join(collapsed_words).decode()
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                len(words) - len(collapsed_words),
                collapsed_text,
            )
        )
    result = periodic_runs.find_periodic_runs(corpus(rows)).collect()
    actual = ((*row[:2], list(map(tuple, row.runs)), *row[3:]) for row in result)
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def test_report_selects_first_run_with_highest_exponent(corpus):
    words = ["x", *"ab" * 13, "y", *"cde" * 25, "z", *"f" * 25]
    report_df = periodic_runs.periodic_run_report(
        corpus([(1, " ".join(words), "a"), EDGE_CASE_ROWS[0]])
    )
    texts = b"1,26,2\n28,75,3\n104,25,1\n", b"x a b y c d e z f", b""
    runs_digest, collapsed_digest, empty_digest = (
        sha256(text).hexdigest() for text in texts
    )
    assert collect_sorted_tuples(report_df) == [
        (1, 3, 28, 75, 3, 25_000, runs_digest, collapsed_digest, 120),
        (9001, 0, None, None, None, None, empty_digest, empty_digest, 0),
    ]


def test_empty_table(corpus):
    assert periodic_runs.periodic_run_report(corpus([])).collect() == []
