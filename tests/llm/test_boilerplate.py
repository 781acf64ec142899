import random
import re
from collections import Counter
from pathlib import Path

import pytest

from joblens.llm import boilerplate
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words, query_documents
from tests.support import assert_same_rows, read_rows


def body(seed, n_words=30):
    return " ".join(generate_words(seed, n_words))


def test_removes_lines_above_per_host_frequency_threshold(corpus):
    # Of the large host's 20 pages, six have the menu and five the footer. The small host has the
    # menu on too few pages for it to count as boilerplate.
    large_host_texts = [f" Menu\r\n{body(n)}\n\nMenu" for n in range(5)] + ["Menu"]
    large_host_texts += [f"{body(n)}\nFooter\nFooter" for n in range(5)] + [
        body(n) for n in range(20, 29)
    ]
    rows = [(n, text, None) for n, text in enumerate(large_host_texts)]
    rows += [(100 + n, f"Menu\n{body(n)}", "small") for n in range(4)]
    rows += [(doc_id, text, "odd") for doc_id, text, _ in EDGE_CASE_ROWS]
    expected_changes = {n: (f"{body(n)}\n", 2) for n in range(5)} | {5: ("", 1)}

    documents_df = corpus(rows)
    cleaned_df = boilerplate.drop_boilerplate_lines(documents_df, max_ratio=0.25)
    assert cleaned_df.columns == documents_df.columns
    assert Counter(
        (r.doc_id, r.text, r.n_removed_lines, r.lines) for r in cleaned_df.collect()
    ) == (
        Counter(
            (doc_id, *expected_changes.get(doc_id, (text, 0)), "extra")
            for doc_id, text, _ in rows
        )
    )


def test_line_removal_matches_sql_and_uses_no_python_udfs(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    sql_path = (
        Path(boilerplate.__file__).parent / "sql/documents_without_boilerplate.sql"
    )
    cleaned_df = boilerplate.documents_without_boilerplate(spark, data_dir)
    assert_same_rows(cleaned_df, query_documents(sql_path.read_text(), data_dir))
    assert not re.search(
        "Python|Arrow|Pandas", cleaned_df._jdf.queryExecution().toString()
    )


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_reference_implementation(corpus):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "é\n", "\n", "#<\t", "\r\n", " ", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    # Boundary cases: exactly 20% of the words repeat in the first text, just over 20% in the second.
    texts += [f"{body(1, 5)} {body(2, n)} {body(1, 5)}" for n in (40, 39)]
    rows = [(n, text, "web") for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    metric_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    metrics_df = boilerplate.evaluate_quality(corpus(rows)).select(
        "doc_id", *metric_columns
    )
    assert Counter(map(tuple, metrics_df.collect())) == Counter(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text, _ in rows
    )


def test_quality_report_computes_metrics_and_keeps_high_quality_documents(
    spark, sample_root
):
    data_dir = sample_root / "sf0.01"
    report = {
        row.doc_id: row
        for row in boilerplate.quality_report(spark, str(data_dir)).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in report.items()} == {
        row["doc_id"]: compute_expected_metrics(row["text"] or "")
        for row in read_rows(data_dir, "documents")
    }
    assert not any(row.kept and row.base_failed for row in report.values())
    high_quality_rows = [
        report[row["doc_id"]]
        for row in read_rows(data_dir, "labels")
        if row["quality"] == 1
    ]
    assert high_quality_rows and all(
        row.kept or row.base_failed for row in high_quality_rows
    )


def test_empty_table(corpus):
    assert boilerplate.drop_boilerplate_lines(corpus([])).collect() == []
    assert boilerplate.evaluate_quality(corpus([])).collect() == []


def test_removes_frequent_lines_and_drops_documents_left_too_short(corpus):
    notice = body(99, 40)
    rows = [(n, f"{notice.upper()}  {n}\n{body(n)}", "web") for n in range(12)]
    rows += [
        (20, f"{notice} 7\n{body(20, 12)}", "web"),
        (21, f"{notice} 7\n{body(21)}", "other"),
    ]
    rows += [(30 + n, body(30), "web") for n in range(20)]
    expected = [(n, body(n)) for n in range(12)] + [
        (doc_id, text) for doc_id, text, _ in rows[13:]
    ]
    expected += [
        (doc_id, text)
        for doc_id, text, _ in EDGE_CASE_ROWS
        if len((text or "").split()) >= 10
    ]

    documents_df = corpus(rows + EDGE_CASE_ROWS)
    filtered_df = boilerplate.apply_quality_rules(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == Counter(
        expected
    )


def make_pages_with_shared_lines():
    """Generate pages for hosts of different sizes, with Pareto-distributed shared lines."""
    rng, rows = random.Random(8), []
    for doc_id in range(400):
        shared_lines = (
            f"Part {int(rng.paretovariate(0.6))} of " + "the menu " * 3
            for _ in range(4)
        )
        padded_line = f" {body(int(rng.paretovariate(0.4)), 9)}\t"
        lines = [*shared_lines, padded_line, "", body(doc_id + 999, 14)]
        text = "\n".join(rng.sample(lines, rng.randint(1, 7)))
        rows.append((doc_id, text, rng.choice(["a", "a", "a", "b", "b", None])))
    return rows


def count_pages_per_line(pages, normalise):
    page_lines = ((host, set(map(normalise, text.split("\n")))) for text, host in pages)
    return Counter(
        (host, line)
        for host, distinct_lines in page_lines
        for line in distinct_lines
        if line
    )


@pytest.mark.parametrize("copies_count_once", [False, True])
def test_line_removal_matches_reference_implementation(corpus, copies_count_once):
    rows = make_pages_with_shared_lines()
    pages = [row[1:] for row in rows]
    pages = set(pages) if copies_count_once else pages
    pages_per_host = Counter(host for _, host in pages)
    pages_per_line = count_pages_per_line(pages, str.strip)
    boilerplate_lines = {
        key
        for key, count in pages_per_line.items()
        if count >= 5 and count / pages_per_host[key[0]] > 0.04
    }
    expected = {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if (host, line.strip()) not in boilerplate_lines
        )
        for doc_id, text, host in rows
    }
    cleaned_df = boilerplate.drop_boilerplate_lines(
        corpus(rows), max_ratio=0.04, copies_count_once=copies_count_once
    )
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == expected
    assert (
        0
        < len(boilerplate_lines)
        < sum(count >= 5 for count in pages_per_line.values())
    )


def test_quality_rules_match_reference_implementation(corpus):
    def normalise_line(line):
        return re.sub("[0-9]+", "0", " ".join(line.lower().split()))

    rows = make_pages_with_shared_lines()
    expected = {}
    pages = {row[1:] for row in rows}
    pages_per_host = Counter(host for _, host in pages)
    pages_per_line = count_pages_per_line(pages, normalise_line)
    frequent_lines = {
        key
        for key, count in pages_per_line.items()
        if count > max(10, 0.03 * pages_per_host[key[0]])
    }
    for doc_id, text, host in rows:
        n_words, _, _, _, n_repeat_words, *_ = compute_expected_metrics(text)
        cleaned_text = "\n".join(
            line
            for line in text.split("\n")
            if (host, normalise_line(line)) not in frequent_lines
        )
        if 100 * n_repeat_words <= 20 * n_words and len(cleaned_text.split()) >= max(
            10, 0.3 * n_words
        ):
            expected[doc_id] = cleaned_text
    filtered_rows = boilerplate.apply_quality_rules(corpus(rows)).collect()
    assert {row.doc_id: row.text for row in filtered_rows} == expected
    assert 20 < len(expected) < 380
