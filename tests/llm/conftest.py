"""Fixtures for small test corpora. All text defined here and in this directory is synthetic."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pytest

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    """address block content digest document kept key line lines n_removed_lines
    n_tokens node page removed root row score shard site size spans token_ids""".split()
)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that are very unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(n_words)]


EDGE_CASE_ROWS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\n\r ", "odd"),
    (9004, "Ünï cödé 中文 😀 \x00 end", None),
    (9005, " ".join(generate_words(9005, 40_000)), "odd"),
    (9006, " ".join(generate_words(9006, 30)), None),
    (9006, " ".join(generate_words(9006, 30)), None),
    (None, " ".join(generate_words(9007, 30)), "odd"),
    (None, None, None),
]


def query_documents(query: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return pa.table(connection.sql(query))


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text, source) rows.

    By default, it adds extra columns whose names conflict with those the operators use.
    """

    def build_corpus(rows, extra_columns=CONFLICTING_COLUMNS):
        records = [
            {
                "doc_id": doc_id,
                "text": text,
                "source": source,
                "n_chars": len(text or ""),
            }
            for doc_id, text, source in rows
        ]
        table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
        for name in extra_columns:
            table = table.append_column(
                name, pa.array(["extra"] * len(rows), pa.string())
            )
        return spark.createDataFrame(table)

    return build_corpus
