"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from joblens import tables
from joblens.analysis import datasets
from joblens.ingest import loads
from joblens.lineage import plain, trees
from joblens.lineage.mappers import load_mappers
from joblens.operators.merge import (
    delete_matching,
    keep_matching,
    mark_matching,
    upsert,
)
from joblens.plans import reports
from joblens.plans.ingest import Ingest
from joblens.sources.store import AuditStore

LINEAGE_TABLES = [*plain.COUNTED_TABLES.values(), *trees.COUNTED_TABLES.values()]


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_read_schemas(df) -> str:
    return " ".join(re.findall("ReadSchema: .*", get_query_plan(df)))


@contextmanager
def override_spark_conf(spark, changed: dict[str, str]):
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changed:
            spark.conf.unset(name)


@pytest.fixture(scope="module")
def store(spark, sample_root):
    return AuditStore(spark, str(sample_root / "sf0.001"))


@pytest.fixture(scope="module")
def mappers(store):
    return load_mappers(store, tables.PLAIN_MAPPER).measured()


@pytest.mark.parametrize("table", LINEAGE_TABLES, ids=lambda table: table.name)
def test_lineage_uses_equi_joins_and_no_python_udfs(mappers, table):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", get_query_plan(table.derive(mappers))
    )


def test_lineage_of_regular_mappers_shuffles_each_table_once(mappers):
    lineage_df = plain.input_output(mappers)
    assert len(re.findall(r"\(\d+\) Exchange", get_query_plan(lineage_df))) == 2
    assert "EqualTo(aud_componentname,tMap)" in get_query_plan(lineage_df)
    assert "aud_expressionfilter" not in get_read_schemas(lineage_df)


@pytest.mark.parametrize(
    ("mapper_type", "module"),
    [(tables.PLAIN_MAPPER, plain), (tables.XML_MAPPER, trees)],
)
def test_colocated_mappers_derive_all_lineage_tables_without_shuffle(
    store, mapper_type, module
):
    (regular_mappers,) = load_mappers(store, mapper_type).colocated()
    for table in (*module.COUNTED_TABLES.values(), module.INPUT_COUNTS):
        assert "Exchange" not in get_query_plan(
            table.derive(regular_mappers)
        ), table.name
    assert not store.spark.catalog.listTables()


def test_load_prunes_unused_fields_of_parsed_files(store):
    ingest = Ingest(store, store.files, loads.ALL_LOADS)
    ingest.run([ingest.parse_step])
    read_schemas = get_read_schemas(
        loads.MAPPER_INPUTS.shred(ingest.documents(loads.MAPPER_INPUTS))
    )
    assert "input_tables" in read_schemas
    assert not re.search("parameters|schemas|output_tables", read_schemas)


def test_jobs_using_only_file_names_prune_the_file_text_column(spark, store):
    assert "file_text" not in get_read_schemas(
        reports.latest_version_numeric(spark, store.data_dir)
    )


def test_parameter_name_filter_is_pushed_down(store):
    access_df = datasets.count_dataset_access(store.read(tables.PARAMETERS))
    assert "In(aud_nameelementnode, [FILENAME,TABLE])" in get_query_plan(access_df)


def test_upsert_deduplicates_map_side_and_shuffles_once(store):
    parameters_df = store.read(tables.PARAMETERS)
    plan = get_query_plan(
        upsert(parameters_df, parameters_df, tables.PARAMETERS.key, ["row_id"])
    )
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "match",
    [
        delete_matching,
        keep_matching,
        lambda df, keys_df: mark_matching(df, keys_df, "hit"),
    ],
)
def test_matching_uses_skew_join_for_a_hot_key(spark, match):
    skewed_df = spark.range(90_000, numPartitions=8).select(
        F.expr("if(id % 3 = 0, 0, id) AS key"), F.xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_spark_conf(spark, skew_join_conf):
        result_df = match(skewed_df, spark.range(1000).toDF("key"))
        result_df.collect()
        assert "SortMergeJoin(skew=true)" in get_query_plan(result_df)
