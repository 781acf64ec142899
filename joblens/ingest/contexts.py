"""Extractors for context variables (environment-specific settings)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.flags import flag
from joblens.ingest.shredding import (
    PROVENANCE_COLUMNS,
    explode_elements,
    select_job_rows,
    unnest,
)


def _explode_shared_variables(documents: DataFrame) -> DataFrame:
    environments = explode_elements(documents, "shared_contexts", "environment")
    return unnest(environments, "environment_shared_variables", "variable")


def extract_group_variables(documents: DataFrame) -> DataFrame:
    """Extract shared context variables per environment. ``namejob`` holds the group name."""
    return select_job_rows(
        _explode_shared_variables(documents),
        aud_environmentcontext="environment_name",
        aud_namecontext="variable_name",
        aud_prompt="variable_prompt",
        aud_promptneeded=flag("variable_promptNeeded", default=True),
        aud_typecontext="variable_type",
        aud_valuecontext="variable_value",
        aud_repositorycontextid="variable_xmi_id",
    )


def extract_group_details(documents: DataFrame) -> DataFrame:
    """Extract the variable names and comments of each shared context group."""
    return select_job_rows(
        _explode_shared_variables(documents),
        aud_namecontext="variable_name",
        aud_commentcontext="variable_comment",
    ).withColumnRenamed("namejob", "namecontextgroup")


def extract_job_variables(documents: DataFrame) -> DataFrame:
    """Extract job-level context variables with their 1-based environment and variable numbers."""
    environments = explode_elements(documents, "own_contexts", "environment")
    return select_job_rows(
        unnest(environments, "environment_own_variables", "variable"),
        context_number=F.col("position")[0] + 1,
        variable_number=F.col("position")[1] + 1,
        environment="environment_name",
        confirmation_needed="environment_confirmationNeeded",
        variable_name="variable_name",
        variable_type="variable_type",
        variable_value="variable_value",
        prompt="variable_prompt",
        prompt_needed="variable_promptNeeded",
        variable_comment="variable_comment",
        repository_context_id="variable_repositoryContextId",
    ).drop(*PROVENANCE_COLUMNS)
