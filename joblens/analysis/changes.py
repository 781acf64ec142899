"""Change detection for new job exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.versions import parse_numeric_version
from joblens.ingest.shredding import extract_active_nodes, unnest
from joblens.operators.merge import keep_matching, union_all
from joblens.sources.workspace import JOB_ITEM, identify_files
from joblens.tables import JOB


def diff_parameters(documents: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the parameters ``added``, ``removed`` or ``changed`` in each exported job."""
    key = [*JOB, "component", "parameter_name"]
    exported = unnest(
        extract_active_nodes(documents), "node_parameters", "parameter"
    ).select(
        *key,
        F.struct("position", F.col("parameter_value").alias("value")).alias("exported")
    )
    stored = (
        keep_matching(parameters, documents.select("nameproject", "name").toDF(*JOB))
        .withColumn("value", F.col("aud_valueelementnode"))
        .select(
            *JOB,
            "aud_componentvalue",
            "aud_nameelementnode",
            F.struct("row_id", "value")
        )
        .toDF(*key, "stored")
    )
    old_value = F.col("stored.value")
    new_value = F.col("exported.value")
    change_kind = (
        F.when(F.col("stored").isNull(), "added")
        .when(F.col("exported").isNull(), "removed")
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    return (
        union_all(exported, stored)
        .dropna(subset=["component", "parameter_name"])
        .groupBy(*key)
        .agg(F.max("stored").alias("stored"), F.max("exported").alias("exported"))
        .select(*key, change_kind, old_value, new_value)
        .toDF(*key, "change_kind", "old_value", "new_value")
        .filter(F.col("change_kind").isNotNull())
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return each job's latest file by numeric version, and its lexicographically highest version.

    Ingestion compares versions as strings, so 0.9 sorts after 0.10; ``differs`` flags the affected
    jobs. Non-numeric versions rank lowest.
    """
    items = identify_files(files).filter(
        (F.col("kind") == JOB_ITEM) & F.col("name").isNotNull()
    )
    versions = items.groupBy("nameproject", "name", "version").agg(
        F.min("file_path").alias("file_path"), F.count("*").alias("files")
    )
    sort_key = F.struct(parse_numeric_version(F.col("version")), "version", "file_path")
    return (
        versions.groupBy("nameproject", "name")
        .agg(
            F.max(sort_key).alias("newest"),
            F.max("version").alias("text_version"),
            F.sum("files").alias("files"),
        )
        .select(
            "nameproject",
            F.col("name").alias("namejob"),
            "newest.file_path",
            "newest.version",
            "text_version",
            (F.col("newest.version") != F.col("text_version")).alias("differs"),
            "files",
        )
    )
