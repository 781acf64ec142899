"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

import joblens
from joblens import tables

SQL_STATEMENTS = {
    path.stem: path.read_text()
    for package in ("analysis", "ingest", "lineage", "plans")
    for path in (Path(joblens.__file__).parent / package / "sql").glob("*.sql")
}
RUN_DATE = datetime(2024, 12, 30, 2, 0, 0, 250)
EARLIER_RUN_DATE = datetime(2024, 3, 31, 2, 30)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset that ignores row and column order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(json.dumps(row, sort_keys=True, default=str) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:2]}\nmissing {missing[:2]}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def contains_whole_word(text: str, name: str) -> bool:
    pattern = rf"(?<![\pL\p{{Nd}}_]){regex.escape(name)}(?![\pL\p{{Nd}}_])"
    return name in text and bool(regex.search(pattern, text))


def write_table(path: Path, table: tables.Table, rows: list[dict]):
    """Write rows as Parquet, using default values for missing non-nullable columns."""
    defaults = {
        "nameproject": "P",
        "namejob": "job",
        "exec_date": EARLIER_RUN_DATE,
        "modified_at": EARLIER_RUN_DATE,
    }
    rows = [{"row_id": row_id, **defaults, **row} for row_id, row in enumerate(rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except ``executiondate``, which gets one audit run."""
    rows_by_table.setdefault("executiondate", [{"lastexecutiondate": RUN_DATE}])
    for table in tables.INPUT_TABLES:
        write_table(
            data_dir / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table
    return str(data_dir)


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for table in tables.INPUT_TABLES:
        connection.register(
            table.name, pq.read_table(f"{data_dir}/{table.name}.parquet")
        )
    return connection


def run_sql(connection, sql: str) -> list[dict]:
    cursor = connection.execute(sql)
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def write_file_tree(base_dir: Path, files: list[dict]) -> str:
    """Write each file row to its relative path under ``base_dir``."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for file in files:
        path = base_dir / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["file_text"] or "").encode())
    return str(base_dir)


def build_xml(tag: str, /, *children: str, **attributes: str | None) -> str:
    formatted_attributes = (
        f" {k}={quoteattr(v)}" for k, v in attributes.items() if v is not None
    )
    return f"<{tag}{''.join(formatted_attributes)}>{''.join(children)}</{tag}>"


def document(root: str, /, *children: str, **attributes: str | None) -> str:
    namespaces = {
        f"xmlns:{prefix}": f"urn:test:{prefix}"
        for prefix in ("xmi", "jobfile", "props")
    }
    return build_xml(root, *children, **attributes, **namespaces)


def parameter(name, value, field="TEXT", *cells: str) -> str:
    return build_xml("elementParameter", *cells, field=field, name=name, value=value)


def node(component: str, *children: str) -> str:
    node_type = component.rpartition("_")[0]
    return build_xml(
        "node", parameter("UNIQUE_NAME", component), *children, componentName=node_type
    )


def make_file_row(path: str, text: str | None) -> dict:
    return {"file_path": path, "workspace": path.split("/")[0], "file_text": text}


def make_job_file(stem: str, *children: str) -> dict:
    return make_file_row(
        f"P/process/{stem}.item", document("jobfile:ProcessType", *children)
    )
