"""Identify stale rows and build filtered copies of the parameter and schema column tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.functions.text import flatten_literal
from joblens.operators.merge import delete_matching
from joblens.tables import CHILD_JOB_CALLS, COMPONENT_KEY, JOB, PARAMETERS

# Parameters that reference databases, tables, files and queries.
DATA_PARAMETER_NAMES = (
    "DBNAME",
    "TYPE",
    "QUERY",
    "TABLE",
    "FILENAME",
    "TEMPDIR",
    "sql",
    "query",
)
# Columns that the design tool adds to every reject flow.
ERROR_COLUMN_NAMES = ("errorCode", "errorMessage")
# The parameter that deactivates a component, and the name and value columns that hold it per table.
ACTIVATE_PARAMETER = "ACTIVATE"
ACTIVATE_COLUMNS = {
    PARAMETERS: ("aud_nameelementnode", "aud_valueelementnode"),
    CHILD_JOB_CALLS: ("aud_name", "aud_value"),
}


def get_registered_names(registry: DataFrame) -> DataFrame:
    """Return the ``namejob`` of every registered job. Jobs with any other name are stale."""
    return registry.select(F.col("job_name").alias("namejob"))


def get_registered_jobs(registry: DataFrame) -> DataFrame:
    """Return the project and name of every registered job."""
    return registry.select("project_name", "job_name").toDF(*JOB)


def filter_confirmed_changes(change_list: DataFrame) -> DataFrame:
    """Keep the change-list entries that record which version of the design tool saved them."""
    return change_list.filter(F.col("studio_version").isNotNull())


def changed_jobs(change_list: DataFrame) -> DataFrame:
    """Return the project and name of every job with a confirmed change."""
    return get_registered_jobs(filter_confirmed_changes(change_list)).dropna()


def is_deactivation_parameter(
    name: str = "aud_nameelementnode", value: str = "aud_valueelementnode"
) -> Column:
    """Check whether the parameter in the ``name`` and ``value`` columns deactivates a component."""
    return F.col(name).eqNullSafe(ACTIVATE_PARAMETER) & F.col(value).eqNullSafe("false")


def without_switched_off(parameters: DataFrame, is_inactive: Column) -> DataFrame:
    """Drop all parameters of any component that has a row matching ``is_inactive``."""
    return delete_matching(
        parameters, parameters.filter(is_inactive).select(*COMPONENT_KEY)
    )


def find_inactive_components(parameters: DataFrame, run_date: Column) -> DataFrame:
    """Return the keys of components recorded as inactive on ``run_date``."""
    return parameters.filter(
        is_deactivation_parameter() & (F.col("exec_date") == run_date)
    ).select(*COMPONENT_KEY)


def cleaned_parameters(parameters: DataFrame) -> DataFrame:
    """Keep the parameters that reference data and strip Java string syntax from their values."""
    return parameters.filter(
        F.col("aud_nameelementnode").isin(*DATA_PARAMETER_NAMES)
    ).withColumn("aud_valueelementnode", flatten_literal("aud_valueelementnode"))


def filter_business_columns(schema_columns: DataFrame) -> DataFrame:
    """Filter out the technical error columns and any schema column with a null name."""
    return schema_columns.filter(~F.col("aud_columnname").isin(*ERROR_COLUMN_NAMES))
