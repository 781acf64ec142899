"""Tests that an audit does not repeat one-time work per table, join pair or XML element."""

import re
from xml.etree import ElementPath

import pyarrow.parquet as pq
import pytest

from joblens import tables
from joblens.ingest import loads
from joblens.lineage import plain
from joblens.lineage.mappers import load_mappers
from joblens.plans import purges
from joblens.plans.ingest import Ingest
from joblens.sources import xml_reader
from joblens.sources.store import AuditStore
from joblens.sources.xml_reader import Elements
from tests.support import collect_sorted_tuples, write_tables
from tests.test_query_plans import get_query_plan


@pytest.fixture(scope="module")
def colocated(spark, tmp_path_factory):
    mapper = {"aud_componentname": "tMap", "aud_componentvalue": "tMap_1"}
    jobs = [{**mapper, "namejob": f"job{n:02d}"} for n in reversed(range(20))]
    input_fields = {"aud_namerowinput": "row1", "aud_namecolumninput": "id"}
    output_fields = {"aud_outputname": "out", "aud_namecolumnoutput": "n"}
    data_dir = write_tables(
        tmp_path_factory.mktemp("mappers"),
        aud_inputtable=[job | input_fields for job in jobs],
        aud_outputtable=[
            job | output_fields | {"aud_expressionoutput": "row1.id + 1"}
            for job in jobs
        ],
    )
    (regular_mappers,) = load_mappers(
        AuditStore(spark, data_dir), tables.PLAIN_MAPPER
    ).colocated()
    return regular_mappers


def test_qualified_column_name_is_computed_before_the_join(colocated):
    lineage_df = plain.input_output(colocated)
    (join_condition,) = re.findall("Join condition: .*", get_query_plan(lineage_df))
    assert "Contains" in join_condition and "concat" not in join_condition
    assert collect_sorted_tuples(lineage_df, "namejob", "input_column") == [
        (f"job{n:02d}", "id") for n in range(20)
    ]


def test_mappers_are_sorted_within_buckets_on_write(colocated):
    buckets = [
        pq.read_table(file)["namejob"].to_pylist()
        for file in colocated.inputs.inputFiles()
    ]
    assert sum(map(len, buckets)) == 20
    assert all(job_names == sorted(job_names) for job_names in buckets)


def test_initial_business_columns_build_from_merged_table_needs_no_shuffle(
    spark, tmp_path
):
    schema_fields = {
        "aud_componentvalue": "tMap_1",
        "aud_connector": "FLOW",
        "aud_namecomponentview": "v",
    }
    data_dir = write_tables(
        tmp_path,
        aud_metadata=[
            schema_fields | {"aud_columnname": name}
            for name in ("id", "id", "errorCode", "name")
        ],
        audit_jobs=[{"project_name": "P", "job_name": "job"}],
    )
    store = AuditStore(spark, data_dir)
    expected = [("id", 1), ("name", 3)]
    step = purges.build_business_columns_step(store)
    assert (
        collect_sorted_tuples(step.rows().rows, "aud_columnname", "row_id") == expected
    )

    Ingest(store, store.export, [loads.SCHEMA_COLUMNS]).run()
    business_columns_df = step.rows().rows
    assert "Exchange" not in get_query_plan(business_columns_df)
    assert (
        collect_sorted_tuples(business_columns_df, "aud_columnname", "row_id")
        == expected
    )


def test_child_elements_are_found_without_elementpath_findall(monkeypatch):
    monkeypatch.delattr(ElementPath, "findall")
    root_spec = Elements(".", parts={"items": Elements("r/group/item", "name")})
    first_group = '<item name="a"/><item name="b"/>'
    second_group = '<item name="c"><item name="deep"/></item>'
    xml_text = f'<r><group>{first_group}</group><item name="stray"/><group>{second_group}</group></r>'
    items = xml_reader._parse_document(xml_text.encode(), root_spec)["items"]
    assert [item["name"] for item in items] == ["a", "b", "c"]
