"""Tests that Python tasks process files in bounded batches, regardless of the total file count."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from joblens.sources import folders
from joblens.sources.xml_reader import Elements, parse_first_well_formed, parse_xml
from tests.support import collect_sorted_tuples

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
XML_LAYOUT = {"items": Elements("r/item", "name")}
FILE_BYTES = 256 * 1024


@pytest.fixture
def files(spark):
    """Create 40 XML files in one partition of a new session, each with one item named after its ID."""
    xml_text = F.format_string(
        '<r><item name="%d"/>%s</r>', "id", F.repeat(F.lit(" "), FILE_BYTES)
    )
    return (
        spark.newSession().range(40, numPartitions=1).withColumn("file_text", xml_text)
    )


@pytest.fixture
def batch_sizes(files, monkeypatch):
    """Patch ``mapInArrow`` to fail as soon as an input or output batch contains too many files."""
    map_in_arrow = type(files).mapInArrow

    def check_batch_sizes(limit, batches):
        for batch in batches:
            if len(batch) > limit:
                raise MemoryError(f"{len(batch)} files in one batch")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(4, func(check_batch_sizes(17, batches))),
            schema,
        )

    monkeypatch.setattr(type(files), "mapInArrow", checked_map_in_arrow)


@pytest.mark.usefixtures("batch_sizes")
def test_parse_xml_limits_batch_size(files):
    parsed_df = parse_xml(files, "file_text", XML_LAYOUT).select(
        "id", F.col("items")[0]["name"]
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        (n, str(n)) for n in range(40)
    ]


def test_parse_xml_preserves_user_configured_batch_limit(files):
    files.sparkSession.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    parse_xml(files, "file_text", XML_LAYOUT)
    assert files.sparkSession.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


@pytest.mark.usefixtures("batch_sizes")
def test_parse_first_well_formed_limits_batch_size(files):
    group_key = F.floor(F.col("id") / 3).cast("string")
    files = files.withColumns(
        {"rivals": group_key, "digest": F.lit(None).cast("string")}
    )
    current_df = parse_first_well_formed(files, XML_LAYOUT).filter("is_current")
    assert sorted(collect_sorted_tuples(current_df, "id")) == [
        (n,) for n in range(0, 40, 3)
    ]


def test_read_files_limits_batch_size(tmp_path):
    file_names = [f"{n}.item" for n in range(10)]
    for name in file_names:
        (tmp_path / name).write_text(" " * FILE_BYTES)
    location = {"workspace": "W", "root": tmp_path.as_uri()}
    listing = [
        {"file_path": name, "inner_path": name, **location} for name in file_names
    ]
    batches = list(folders._read_files([pa.RecordBatch.from_pylist(listing)]))
    assert [len(batch) for batch in batches] == [4, 4, 2]
    assert [
        path for batch in batches for path in batch["file_path"].to_pylist()
    ] == file_names
