"""Extractors for property and screenshot files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.images import parse_png_size
from joblens.ingest.shredding import (
    explode_elements,
    select_job_rows,
    get_last_per_key_in_file,
    unnest,
)
from joblens.operators.constraints import reject_where
from joblens.tables import JOB

_DOC_COLUMN_MAPPING = {
    "purpose": "property_purpose",
    "description": "property_description",
    "version": "property_version",
    "statuscode": "property_statusCode",
    "item": "property_item",
    "displayname": "property_displayName",
}


def extract_job_docs(documents: DataFrame) -> DataFrame:
    """Extract each job's purpose, description and status."""
    return select_job_rows(
        explode_elements(documents, "properties", "property"), **_DOC_COLUMN_MAPPING
    )


def extract_context_group_docs(documents: DataFrame) -> DataFrame:
    """Extract each context group's documentation, using the property label as the group name."""
    return select_job_rows(
        explode_elements(documents, "properties", "property"),
        namecontextgroup="property_label",
        property_id=F.coalesce("property_id", "property_xmi_id"),
        **_DOC_COLUMN_MAPPING,
    ).drop("namejob")


def extract_additional_properties(documents: DataFrame) -> DataFrame:
    """Extract each job's custom key-value properties, keeping the last value for each key."""
    properties = unnest(
        explode_elements(documents, "properties", "property"),
        "property_extras",
        "extra",
    )
    latest = get_last_per_key_in_file(
        properties.filter(F.col("extra_key").isNotNull()), ["extra_key"]
    )
    return latest.select(*JOB, "extra_key", "extra_value")


def extract_screenshots(documents: DataFrame) -> DataFrame:
    """Extract job screenshots and their dimensions, rejecting any that are not base64 PNGs."""
    screenshots = explode_elements(documents, "screenshots", "picture")
    rows = select_job_rows(
        screenshots.withColumn("size", parse_png_size(F.col("picture_value"))),
        cle="picture_key",
        screenshot_value="picture_value",
        width="size.width",
        height="size.height",
    )
    return reject_where(rows, F.col("width").isNull(), "not_a_png")
