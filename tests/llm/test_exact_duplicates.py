from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from joblens.llm import exact_duplicates
from tests.llm.conftest import EDGE_CASE_ROWS, query_documents
from tests.support import assert_same_rows

ROWS = [(n, "hot" if n % 3 else f"text {n % 50}", "web") for n in range(300)] + [
    (300, "Hot", "web"),
    (301, "hot ", "web"),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("digest", ["sha256", "colliding"])
def test_keeps_max_doc_id_per_text(corpus, digest):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )

    result_df = exact_duplicates.find_exact_duplicates(
        corpus(ROWS).repartition(7),
        salts=3,
        digest=F.lit(0) if digest == "colliding" else None,
    )
    assert Counter(map(tuple, result_df.drop("digest").collect())) == expected


def test_report_matches_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    query = (
        Path(exact_duplicates.__file__).parent / "sql/exact_duplicates.sql"
    ).read_text()
    report_df = exact_duplicates.exact_duplicate_report(spark, data_dir)
    assert_same_rows(report_df, query_documents(query, data_dir))


def test_empty_table(corpus):
    assert exact_duplicates.find_exact_duplicates(corpus([])).collect() == []
