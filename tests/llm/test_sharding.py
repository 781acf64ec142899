from collections import Counter

from pyspark.sql import functions as F

from joblens.llm import sharding
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words

DOCUMENT_ROWS = [
    (n, "copy " * 40 if n % 3 else " ".join(generate_words(n, n % 90)), "web")
    for n in range(200)
]
SHARD_SIZE_LIMIT = 3000


def split(members, prefix=""):
    """Map each shard name to its (hash bits, byte size) members by recursively splitting oversized buckets."""
    if (
        sum(size for _, size in members) <= SHARD_SIZE_LIMIT
        or len({bits for bits, _ in members}) == 1
    ):
        return {f"s{prefix}": members} if members else {}
    child_buckets = ([m for m in members if m[0][len(prefix)] == bit] for bit in "01")
    return split(next(child_buckets), prefix + "0") | split(
        next(child_buckets), prefix + "1"
    )


def test_splits_only_oversized_buckets_and_preserves_all_rows(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "LEVELS_PER_PASS", 4)
    documents_df = corpus(DOCUMENT_ROWS + EDGE_CASE_ROWS)
    hashed_rows = documents_df.select(
        F.xxhash64("doc_id", "text"), "doc_id", "text"
    ).collect()
    members = [
        (f"{key % 2**64:064b}", len((text or "").encode()))
        for key, _, text in hashed_rows
    ]
    expected = split(members)

    sharded_df = sharding.write_shards(documents_df, str(tmp_path), SHARD_SIZE_LIMIT)
    assert sorted(sharded_df.columns) == sorted(documents_df.columns)
    assert Counter(
        (row.doc_id, row.text, row.shard) for row in sharded_df.collect()
    ) == Counter(
        (doc_id, text, next(shard for shard in expected if member in expected[shard]))
        for (_, doc_id, text), member in zip(hashed_rows, members, strict=True)
    )
    directory_rows = spark.read.parquet(f"{tmp_path}/directory").collect()
    assert {row.shard: (row.n_documents, row.n_bytes) for row in directory_rows} == {
        shard: (len(rows), sum(size for _, size in rows))
        for shard, rows in expected.items()
    }
    assert [row.n_documents for row in directory_rows if row.oversized] == [1]
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(expected)


def test_bucket_exactly_at_size_limit_is_not_split(corpus):
    directory_df = sharding.build_shard_directory(
        corpus([(1, "éé", "a"), (2, "ab", "a")]), max_bytes=6
    )
    assert [
        (row.shard, row.n_bytes, row.oversized) for row in directory_df.collect()
    ] == [("s", 6, False)]


def test_empty_table(spark, corpus, tmp_path):
    corpus([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.shard_documents(spark, str(tmp_path)).collect() == []


def test_report_lists_every_document_with_its_shard_size(spark, corpus, tmp_path):
    corpus(DOCUMENT_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    report = sharding.shard_documents(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.n_bytes for row in report} == {
        n: len(text) for n, text, _ in DOCUMENT_ROWS
    }
    for row in report:
        shard_doc_sizes = [
            other.n_bytes for other in report if other.shard == row.shard
        ]
        assert (row.shard_documents, row.shard_bytes) == (
            len(shard_doc_sizes),
            sum(shard_doc_sizes),
        )
