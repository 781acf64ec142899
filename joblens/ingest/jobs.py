"""Extractors for job-level metadata: connections, parameters, routines and subjobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.flags import flag
from joblens.ingest.shredding import (
    explode_elements,
    select_job_rows,
    unnest,
    deduplicate_rows,
)

# Job parameters that control how a job is launched and displayed.
RUN_SETTING_NAMES = (
    "JOB_RUN_VM_ARGUMENTS",
    "JOB_RUN_VM_ARGUMENTS_OPTION",
    "SCREEN_OFFSET_X",
    "SCREEN_OFFSET_Y",
)


def extract_connections(documents: DataFrame) -> DataFrame:
    """Extract one row per parameter of each connection between two components."""
    connections = explode_elements(documents, "connections", "link")
    rows = select_job_rows(
        unnest(connections, "link_connection_parameters", "parameter"),
        aud_sourcecomponent="link_source",
        aud_targetcomponent="link_target",
        aud_connectorname="link_connectorName",
        aud_labelrow="link_label",
        aud_linestyle="link_lineStyle",
        aud_metaname="link_metaname",
        aud_offsetlabelx="link_offsetLabelX",
        aud_offsetlabely="link_offsetLabelY",
        aud_outputid="link_outputId",
        aud_field="parameter_field",
        aud_name="parameter_name",
        aud_value="parameter_value",
        aud_show=flag("parameter_show", default=False),
    )
    return deduplicate_rows(rows)


def parameters(documents: DataFrame) -> DataFrame:
    """Extract job-level parameters."""
    return select_job_rows(
        explode_elements(documents, "job_parameters", "parameter"),
        aud_field="parameter_field",
        aud_name="parameter_name",
        aud_show="parameter_show",
        aud_value="parameter_value",
    )


def extract_parameter_cells(documents: DataFrame) -> DataFrame:
    """Extract the cells of table-typed job-level parameters."""
    job_parameters = explode_elements(documents, "job_parameters", "parameter")
    return select_job_rows(
        unnest(job_parameters, "parameter_job_cells", "cell"),
        aud_name="parameter_name",
        aud_elementref="cell_elementRef",
        aud_value="cell_value",
    )


def extract_run_settings(documents: DataFrame) -> DataFrame:
    """Extract each job's JVM arguments and screen offsets."""
    settings = parameters(documents).filter(F.col("aud_name").isin(*RUN_SETTING_NAMES))
    return deduplicate_rows(settings.withColumn("aud_show", flag("aud_show")))


def extract_routines(documents: DataFrame) -> DataFrame:
    """Extract the shared code routines that each job declares."""
    return select_job_rows(
        explode_elements(documents, "routines", "routine"),
        aud_idroutine="routine_id",
        aud_nameroutine="routine_name",
    )


def extract_subjobs(documents: DataFrame) -> DataFrame:
    """Extract the names and titles of each job's subjobs."""
    subjob_parameters = explode_elements(documents, "subjob_parameters", "parameter")
    return select_job_rows(
        subjob_parameters.filter(
            F.col("parameter_name").isin("UNIQUE_NAME", "SUBJOB_TITLE")
        ),
        aud_name="parameter_name",
        aud_value="parameter_value",
    )
