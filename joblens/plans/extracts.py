"""Jobs that extract data from the exported files that the audit tables do not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.ingest import contexts, documentation, mappers, nodes
from joblens.operators.constraints import REJECT_REASON
from joblens.sources.store import AuditStore
from joblens.sources.workspace import (
    JOB_ITEM,
    JOB_PROPERTIES,
    KINDS,
    parse_current_documents,
    parse_files,
)


def mapper_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the links defined in each job's mappers."""
    files_df = AuditStore(spark, data_dir, target).files()
    return mappers.extract_links(parse_current_documents(files_df, JOB_ITEM, ["links"]))


def property_extras(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the additional key-value properties in each job's documentation."""
    files_df = AuditStore(spark, data_dir, target).files()
    return documentation.extract_additional_properties(
        parse_current_documents(files_df, JOB_PROPERTIES, ["extras"])
    )


def job_own_contexts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the context variables declared in each job, per environment."""
    files_df = AuditStore(spark, data_dir, target).files()
    return contexts.extract_job_variables(
        parse_current_documents(files_df, JOB_ITEM, ["own_variables"])
    )


def table_parameter_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the cells of table-typed parameters, grouped into records."""
    files_df = AuditStore(spark, data_dir, target).files()
    return nodes.extract_parameter_records(
        parse_current_documents(files_df, JOB_ITEM, ["cells"])
    )


def quarantined_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the files an ingest would quarantine, with the line and column of any XML error."""
    parsed_df = parse_files(
        AuditStore(spark, data_dir, target).files(), KINDS, parts=()
    )
    return parsed_df.filter(F.col(REJECT_REASON).isNotNull())
