"""Identify the database tables and files that jobs read and write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.functions.text import (
    WORD_CHARACTERS,
    ascii_lower,
    flatten_literal,
    normalize_name,
    extract_matches,
)
from joblens.operators.partitioning import tiled_join
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import latest_per_key
from joblens.tables import JOB, PARAMETERS

DATASET_KEY = ("nameproject", "dataset_kind", "dataset")

_SQL_TOKEN = f"[{WORD_CHARACTERS}.]++"
# Capture the table name in a lookahead without consuming it, since it may itself be a keyword.
_SQL_SOURCE = rf"(?:from|join)[ \t\r\n]++(?=({_SQL_TOKEN}))"


def _get_latest_parameter_values(parameters: DataFrame, *names: str) -> DataFrame:
    filtered_df = parameters.filter(F.col("aud_nameelementnode").isin(*names))
    latest_df = latest_per_key(
        filtered_df.filter(F.col("aud_componentvalue").isNotNull()), PARAMETERS.key
    )
    return latest_df.withColumnRenamed("aud_componentvalue", "component").withColumn(
        "value", flatten_literal("aud_valueelementnode")
    )


def extract_component_datasets(parameters: DataFrame) -> DataFrame:
    """Extract the table or file of each input and output component; ``reads`` is true for inputs.

    Names are normalised by removing quotes, trimming spaces and lower-casing ASCII letters.
    Context variables in names are not resolved.
    """
    component_type = F.col("aud_componentname")
    return (
        _get_latest_parameter_values(parameters, "TABLE", "FILENAME")
        .withColumn("dataset", normalize_name("value"))
        .filter(
            (component_type.contains("Input") | component_type.contains("Output"))
            & (F.col("dataset") != "")
        )
        .select(
            *JOB,
            "component",
            F.col("aud_nameelementnode").alias("dataset_kind"),
            "dataset",
            component_type.contains("Input").alias("reads"),
        )
    )


def count_dataset_access(parameters: DataFrame) -> DataFrame:
    """Count the components of each job that read and write each dataset."""
    return (
        extract_component_datasets(parameters)
        .groupBy(*JOB, "dataset_kind", "dataset")
        .agg(
            F.count_if("reads").alias("readers"),
            F.count_if(~F.col("reads")).alias("writers"),
        )
    )


def find_job_dependencies(access_counts: DataFrame) -> DataFrame:
    """Pair each job with the other jobs in its project that read its output.

    The writer-to-reader join is many-to-many, so a tiled join handles skew on heavily used datasets.
    """
    access_counts = snapshot(access_counts).rows
    job = F.col("namejob")
    writers = access_counts.filter(F.col("writers") > 0).select(
        *DATASET_KEY, job.alias("writer_job")
    )
    readers = access_counts.filter(F.col("readers") > 0).select(
        *DATASET_KEY, job.alias("reader_job")
    )
    return (
        tiled_join(writers, readers, DATASET_KEY)
        .filter(F.col("writer_job") != F.col("reader_job"))
        .groupBy("nameproject", "writer_job", "reader_job")
        .agg(F.count("*").alias("datasets"), F.min("dataset").alias("first_dataset"))
    )


def _extract_table_names(sql_column: str) -> Column:
    return extract_matches(ascii_lower(sql_column), _SQL_SOURCE, skipped=_SQL_TOKEN)


def count_sql_source_tables(parameters: DataFrame) -> DataFrame:
    """Count the references to each table after ``from`` or ``join`` in each component's SQL.

    This scans for keywords instead of parsing, so it also works on dynamic SQL built in Java.
    """
    return (
        _get_latest_parameter_values(parameters, "QUERY", "sql", "query")
        .select(
            *JOB,
            "component",
            F.explode(_extract_table_names("value")).alias("source_table"),
        )
        .groupBy(*JOB, "component", "source_table")
        .agg(F.count("*").alias("mentions"))
    )
