"""Classify and parse the files of an exported workspace, and select their current versions.

Input rows have ``file_path`` (``WORKSPACE/AREA/.../NAME``), ``workspace`` and ``file_text``.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from joblens.functions.versions import parse_numeric_version
from joblens.operators.constraints import REJECT_REASON
from joblens.operators.merge import mark_matching, union_all
from joblens.operators.windows import first_per_key
from joblens.sources.file_layout import FILE_LAYOUT
from joblens.sources.xml_reader import (
    XML_ERROR,
    Layout,
    parse_first_well_formed,
    parse_xml,
    prune_layout,
    layout_to_schema,
)

JOB_ITEM = "job_item"
JOB_PROPERTIES = "job_properties"
JOB_SCREENSHOT = "job_screenshot"
CONTEXT_ITEM = "context_item"
CONTEXT_PROPERTIES = "context_properties"
OTHER = "other"

# The workspace area and file extension that identify each file kind.
KINDS = {
    JOB_ITEM: ("process", ".item"),
    JOB_PROPERTIES: ("process", ".properties"),
    JOB_SCREENSHOT: ("process", ".screenshot"),
    CONTEXT_ITEM: ("context", ".item"),
    CONTEXT_PROPERTIES: ("context", ".properties"),
}

IDENTITY_COLUMNS = ("file_path", "kind", "nameproject", "name", "version")

# Jobs: PROJECT.JOB_VERSION.EXTENSION. Context groups: GROUP_VERSION.EXTENSION or GROUP.EXTENSION.
_JOB_FILE_NAME_PATTERN = r"(?s)\A([^.]+)\.(.+)_([^_]+)\.[a-z]+\z"
_CONTEXT_FILE_NAME_PATTERN = r"(?s)\A(.*?)(_[^_]*)?\.[a-z]+\z"


def identify_files(files_df: DataFrame) -> DataFrame:
    """Derive ``kind``, ``nameproject``, ``name`` and ``version`` from each file's path.

    ``name`` is the job or context group name. The last three columns are null for unknown file
    kinds and misnamed job files. The file text or file listing columns are passed through.
    """
    area = F.split_part("file_path", F.lit("/"), F.lit(2))
    file_name = F.substring_index("file_path", "/", -1)
    kind_cases = (
        F.when((area == folder) & file_name.endswith(extension), kind)
        for kind, (folder, extension) in KINDS.items()
    )

    def extract_by_kind(job_regex_group: int, context_value: Column) -> Column:
        job_value = F.nullif(
            F.regexp_extract(file_name, _JOB_FILE_NAME_PATTERN, job_regex_group),
            F.lit(""),
        )
        kind = F.col("kind")
        return F.when(kind.startswith("job_"), job_value).when(
            kind.startswith("context_"), context_value
        )

    version_suffix = F.nullif(
        F.regexp_extract(file_name, _CONTEXT_FILE_NAME_PATTERN, 2), F.lit("")
    )
    return files_df.withColumn("kind", F.coalesce(*kind_cases, F.lit(OTHER))).select(
        "file_path",
        "kind",
        extract_by_kind(1, F.col("workspace")).alias("nameproject"),
        extract_by_kind(
            2, F.regexp_extract(file_name, _CONTEXT_FILE_NAME_PATTERN, 1)
        ).alias("name"),
        extract_by_kind(
            3, F.coalesce(F.substr(version_suffix, F.lit(2)), F.lit("unknown"))
        ).alias("version"),
        *files_df.drop("file_path", "workspace", "modified_at").columns,
    )


def split_by_job_names(
    files_df: DataFrame, names_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split files into (matched, unmatched) by joining their job name to ``names_df.namejob``."""
    file_name = F.substring_index("file_path", "/", -1)
    condition = (
        F.regexp_extract(file_name, _JOB_FILE_NAME_PATTERN, 2) == names_df["namejob"]
    )
    return files_df.join(names_df, condition, "left_semi"), files_df.join(
        names_df, condition, "left_anti"
    )


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Compute a short checksum over all values in the given DataFrames."""
    # Spark's hash skips nulls, so hash each column's null flag as well.
    hash_dfs = (
        df.select(
            F.xxhash64(F.lit(index), "*", *map(F.isnull, df.columns)).alias("hash")
        )
        for index, df in enumerate(dfs)
    )
    hash_sum = (
        union_all(*hash_dfs).agg(F.sum(F.col("hash").cast("decimal(20, 0)"))).first()[0]
        or 0
    )
    return f"{int(hash_sum) % 2**64:016x}"


def build_document_schema(parts: Collection[str]) -> StructType:
    """Build the schema of a parsed file, limited to the given layout parts."""
    schema = layout_to_schema(
        prune_layout(FILE_LAYOUT, parts), " ".join(IDENTITY_COLUMNS)
    )
    if "nodes" in schema.names:
        schema["nodes"].dataType.elementType.add("component", "string")
    return schema


def _select_active_nodes(node_schema: StructType) -> Column:
    def is_deactivation_parameter(parameter: Column) -> Column:
        return (
            parameter["field"].eqNullSafe("CHECK")
            & parameter["name"].eqNullSafe("ACTIVATE")
            & parameter["value"].eqNullSafe("false")
        )

    def is_unique_name_parameter(parameter: Column) -> Column:
        return (parameter["field"] == "TEXT") & (parameter["name"] == "UNIQUE_NAME")

    def with_component(node: Column) -> Column:
        fields = (
            node[field].alias(field)
            for field in node_schema.names
            if field != "component"
        )
        name_parameter = F.try_element_at(
            F.filter(node["parameters"], is_unique_name_parameter), F.lit(-1)
        )
        return F.struct(*fields, name_parameter["value"].alias("component"))

    active_nodes = F.filter(
        "nodes", lambda node: ~F.exists(node["parameters"], is_deactivation_parameter)
    )
    return F.transform(active_nodes, with_component).alias("nodes")


def _layout(parts: Collection[str]) -> Layout:
    # Nodes always need their parameters, which hold the activation flag and component name.
    has_nodes = "nodes" in prune_layout(FILE_LAYOUT, parts)
    return prune_layout(FILE_LAYOUT, [*parts, "parameters"] if has_nodes else parts)


def _to_documents(parsed_df: DataFrame, parts: Collection[str]) -> DataFrame:
    schema = build_document_schema(parts)
    if "nodes" in schema.names:
        parsed_df = parsed_df.withColumn(
            "nodes", _select_active_nodes(schema["nodes"].dataType.elementType)
        )
    reject_reason = (
        F.when(F.col("kind") == OTHER, None)
        .when(F.col("name").isNull(), "misnamed")
        .otherwise(F.concat(F.lit("malformed: "), XML_ERROR))
    )
    return parsed_df.withColumn(REJECT_REASON, reject_reason).drop(XML_ERROR)


def parse_files(
    files_df: DataFrame, kinds: Collection[str], parts: Collection[str]
) -> DataFrame:
    """Parse files of the given kinds, setting a reject reason on misnamed and malformed ones.

    Deactivated nodes are dropped. A node's ``component`` is its last ``UNIQUE_NAME`` value.
    """
    selected_df = identify_files(files_df).filter(F.col("kind").isin(sorted(kinds)))
    text = F.when(F.col("name").isNotNull(), F.col("file_text"))
    xml_df = selected_df.select(*IDENTITY_COLUMNS, text.alias("file_text"))
    return _to_documents(parse_xml(xml_df, "file_text", _layout(parts)), parts)


def parse_version_candidates(
    files_df: DataFrame,
    parts: Collection[str],
    reader_factory: Callable[[], Callable] | None,
) -> DataFrame:
    """Like ``parse_files``, but extract parts only from each version group's ``is_current`` file.

    Expects identified files sorted by the group key ``rivals``, then ``version_priority_order``.
    """
    candidates_df = files_df.withColumn(
        "rivals", F.when(F.col("name").isNotNull(), F.col("rivals"))
    )
    return _to_documents(
        parse_first_well_formed(candidates_df, _layout(parts), reader_factory), parts
    )


def version_group_key() -> list[Column]:
    """Return the key that groups versions of the same job or context group.

    Jobs are grouped by name across projects, context groups only within their workspace.
    """
    workspace = F.when(F.col("kind").startswith("context_"), F.col("nameproject"))
    return [F.col("kind"), F.col("name"), workspace]


def version_priority_order(numeric: bool) -> list[Column]:
    """Order by version descending (as text unless ``numeric``), then by path to break ties."""
    numeric_order = [parse_numeric_version(F.col("version")).desc()] if numeric else []
    return [*numeric_order, F.desc("version"), F.asc("file_path")]


def drop_superseded(documents_df: DataFrame, *, numeric: bool = False) -> DataFrame:
    """Keep the highest version of each job and context group, plus all rejected files."""
    group_key = version_group_key()
    if REJECT_REASON in documents_df.columns:
        group_key.append(F.when(F.col(REJECT_REASON).isNotNull(), F.col("file_path")))
    return first_per_key(documents_df, group_key, *version_priority_order(numeric))


def parse_current_documents(
    files_df: DataFrame, kind: str, parts: Collection[str]
) -> DataFrame:
    """Parse the given parts from files of one kind, keeping only valid, current versions."""
    valid_df = parse_files(files_df, [kind], parts).filter(
        F.col(REJECT_REASON).isNull()
    )
    return drop_superseded(valid_df.drop(REJECT_REASON))


def build_file_inventory(valid_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Return each file's identity columns and ``status``.

    The status is one of current, superseded, ignored, misnamed or malformed.
    """
    current_df = drop_superseded(valid_df.filter(F.col("kind") != OTHER)).select(
        "file_path"
    )
    status = (
        F.when(F.col("kind") == OTHER, "ignored")
        .when(F.col("is_current"), "current")
        .otherwise("superseded")
    )
    return (
        mark_matching(valid_df, current_df, "is_current")
        .select(*IDENTITY_COLUMNS, status.alias("status"))
        .union(
            quarantined_df.select(
                *IDENTITY_COLUMNS, F.substring_index(REJECT_REASON, ":", 1)
            )
        )
    )
