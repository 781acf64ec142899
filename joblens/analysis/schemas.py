"""Detect schema mismatches between data producers and consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.analysis.datasets import DATASET_KEY, extract_component_datasets
from joblens.operators.merge import keep_matching, build_lookup_table, disable_broadcast
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import latest_per_key
from joblens.tables import JOB

_FLOW_KEY = (*JOB, "source_component", "target_component", "schema_name")
_SCHEMA_KEY = (*JOB, "component", "view_name")


def _select_flow_columns(schema_columns: DataFrame) -> DataFrame:
    return schema_columns.filter(
        (F.col("aud_connector") == "FLOW") & F.col("aud_columnname").isNotNull()
    ).select(
        *JOB,
        F.col("aud_componentvalue").alias("component"),
        F.col("aud_namecomponentview").alias("view_name"),
        F.col("aud_columnname").alias("column_name"),
        "aud_type",
        "row_id",
    )


def _get_latest_columns(columns: DataFrame) -> DataFrame:
    return disable_broadcast(latest_per_key(columns, [*_SCHEMA_KEY, "column_name"]))


def find_flow_schema_mismatches(
    connections: DataFrame, schema_columns: DataFrame
) -> DataFrame:
    """Find flow columns that are ``not_received``, ``not_sent`` or differ in ``type``.

    A flow is compared only if its source and target schemas are both known. Flows into aggregators
    are excluded, because an aggregator's schema describes its output.
    """
    columns = _select_flow_columns(schema_columns)
    flows = (
        connections.filter(F.col("aud_connectorname") == "FLOW")
        .select(*JOB, "aud_sourcecomponent", "aud_targetcomponent", "aud_metaname")
        .toDF(*_FLOW_KEY)
        .filter(~F.col("target_component").startswith("tAggregate"))
        .distinct()
    )
    schemas = columns.select(*_SCHEMA_KEY)
    flows = keep_matching(flows, schemas.toDF(*JOB, "source_component", "schema_name"))
    target_schemas = schemas.filter(F.col("component") == F.col("view_name")).drop(
        "view_name"
    )
    flows = keep_matching(flows, target_schemas.toDF(*JOB, "target_component"))

    is_source = F.col("sends")
    target = F.col("target_component")
    endpoints = flows.withColumn("sends", F.explode(F.lit([True, False]))).withColumns(
        {
            "component": F.when(is_source, F.col("source_component")).otherwise(target),
            "view_name": F.when(is_source, F.col("schema_name")).otherwise(target),
        }
    )
    mismatch_type = (
        F.when(~F.col("is_received"), "not_received")
        .when(~F.col("is_sent"), "not_sent")
        .when(F.col("sent_type") != F.col("received_type"), "type")
    )
    return (
        endpoints.join(_get_latest_columns(columns), list(_SCHEMA_KEY))
        .groupBy(*_FLOW_KEY, "column_name")
        .agg(
            F.bool_or(is_source).alias("is_sent"),
            F.bool_or(~is_source).alias("is_received"),
            F.max(F.when(is_source, F.col("aud_type"))).alias("sent_type"),
            F.max(F.when(~is_source, F.col("aud_type"))).alias("received_type"),
        )
        .select(
            *_FLOW_KEY,
            "column_name",
            mismatch_type.alias("problem"),
            "sent_type",
            "received_type",
        )
        .filter(F.col("problem").isNotNull())
    )


def detect_schema_drift(parameters: DataFrame, schema_columns: DataFrame) -> DataFrame:
    """Find columns that differ between the writer and reader schemas of a table or file.

    A column is reported if it is ``never_written``, ``never_read`` or declared with more than one
    ``type``. Only datasets that their project both writes and reads with a known schema are
    compared. Writers and readers are counted per column to avoid a many-to-many join.
    """
    columns = _select_flow_columns(schema_columns).filter(
        F.col("component") == F.col("view_name")
    )
    dataset_columns = _get_latest_columns(columns).join(
        extract_component_datasets(parameters), [*JOB, "component"]
    )
    column_stats = snapshot(
        dataset_columns.groupBy(*DATASET_KEY, "column_name").agg(
            F.count_if(~F.col("reads")).alias("writers"),
            F.count_if("reads").alias("readers"),
            F.min("aud_type").alias("first_type"),
            F.max("aud_type").alias("last_type"),
        )
    ).rows
    is_read_and_written = (F.max("writers") > 0) & (F.max("readers") > 0)
    dataset_flags = build_lookup_table(
        column_stats, DATASET_KEY, is_read_and_written.alias("is_shared")
    )
    drift_type = (
        F.when(F.col("writers") == 0, "never_written")
        .when(F.col("readers") == 0, "never_read")
        .when(F.col("first_type") != F.col("last_type"), "type")
    )
    return (
        column_stats.join(
            dataset_flags.filter(F.col("is_shared")), list(DATASET_KEY), "left_semi"
        )
        .withColumn("problem", drift_type)
        .filter(F.col("problem").isNotNull())
    )
