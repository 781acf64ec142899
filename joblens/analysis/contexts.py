"""Audit the usage and declarations of context variables."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens import tables
from joblens.functions.text import (
    JAVA_STRING_PATTERN,
    WORD_PATTERN,
    is_not_blank,
    decode_java_string,
    extract_matches,
    remove_double_quotes,
)
from joblens.ingest.shredding import extract_active_nodes, explode_elements, unnest
from joblens.operators.merge import union_all
from joblens.operators.windows import first_per_key, latest_per_key
from joblens.tables import JOB, Table

# Columns that contain Java expressions, by table.
EXPRESSION_COLUMNS = {
    tables.PARAMETERS: ("aud_valueelementnode",),
    tables.PARAMETER_CELLS: ("aud_valueelementref",),
    tables.MAPPER_INPUTS: ("aud_expressionjoin", "aud_expressionfilterinput"),
    tables.MAPPER_OUTPUTS: ("aud_expressionoutput", "aud_expressionfilteroutput"),
    tables.MAPPER_VARIABLES: ("aud_expressionvar",),
}
# Component parameters that hold database connection details and credentials.
CONNECTION_PARAMETER_NAMES = ("HOST", "PORT", "DBNAME", "USER", "PASS")


def _extract_expressions(table: Table, df: DataFrame) -> DataFrame:
    columns = EXPRESSION_COLUMNS[table]
    if table in tables.PLAIN_TO_XML_TABLE:
        df = df.filter(F.col("aud_componentname") == tables.PLAIN_MAPPER)
    df = df.filter(
        reduce(or_, (F.col(column).contains("context.") for column in columns))
    )
    id_columns = [*JOB, "aud_componentname", "aud_componentvalue"]
    expressions = df.unpivot(id_columns, list(columns), "found_in", "aud_expression")
    return expressions.select("found_in", *id_columns, "aud_expression")


def find_context_usage(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Find distinct parameters, plain-mapper expressions and filters that use context variables."""
    expressions = union_all(
        *(_extract_expressions(table, df) for table, df in table_dfs.items())
    )
    return expressions.filter(F.col("aud_expression").contains("context.")).distinct()


def audit_context_variables(documents: DataFrame) -> DataFrame:
    """Assign a ``status`` to each variable that a job declares or its active components use.

    The status is ``unused``, ``undeclared``, ``incomplete`` (missing from some environment) or
    ``ok``.
    """
    text = F.concat_ws(" ", "part_value", "part_expression", "part_expressionFilter")
    usages = (
        unnest(extract_active_nodes(documents), "node_descendants", "part")
        .withColumn("text", text)
        .filter(F.col("text").contains("context."))
        .select(
            *JOB,
            F.explode(extract_matches("text", rf"context\.(?=({WORD_PATTERN}))")).alias(
                "variable_name"
            ),
        )
    )

    environment_count = F.size("own_contexts").alias("total")
    declared_name = F.explode(
        F.array_distinct(F.array_compact("environment_own_variables.name"))
    )
    declarations = explode_elements(
        documents, "own_contexts", "environment", environment_count
    ).select(*JOB, "total", declared_name.alias("variable_name"))

    status = (
        F.when(F.col("uses") == 0, "unused")
        .when(F.col("environments") == 0, "undeclared")
        .when(F.col("environments") < F.col("total"), "incomplete")
        .otherwise("ok")
    )
    return (
        union_all(usages, declarations)
        .groupBy(*JOB, "variable_name")
        .agg(
            F.count_if(F.col("total").isNull()).alias("uses"),
            F.count("total").alias("environments"),
            F.max("total").alias("total"),
        )
        .select(*JOB, "variable_name", "uses", "environments", status.alias("status"))
    )


def resolve_settings(documents: DataFrame) -> DataFrame:
    """Resolve each parameter that uses a context variable to its value in every ``environment``.

    Only ``+`` concatenations of string literals and ``context.NAME`` terms can be resolved.
    ``status`` is the first match of: ``code`` for any other expression, ``unset`` if a variable has
    no value in the environment, ``secret`` for a password, otherwise ``resolved``. Only resolved
    rows have a ``resolved_value``, with variable values substituted verbatim. For duplicate
    parameter or variable names, the last definition takes precedence. Every join key includes the
    file path, so skew is bounded by the size of a single file.
    """
    term_pattern = rf"(?:{JAVA_STRING_PATTERN}|context\.{WORD_PATTERN})"
    whitespace = r"[ \t\r\n]*+"
    is_resolvable = F.col("value").rlike(
        rf"\A{whitespace}{term_pattern}(?:{whitespace}\+{whitespace}{term_pattern})*+{whitespace}\z"
    )
    is_literal = F.col("term").startswith('"')
    setting_key = ["file_path", *JOB, "component", "parameter_name"]
    parameters = unnest(
        extract_active_nodes(documents), "node_parameters", "parameter"
    ).select(
        *setting_key,
        "position",
        "parameter_field",
        F.col("parameter_value").alias("value"),
    )
    terms = (
        first_per_key(
            parameters.dropna(subset=setting_key), setting_key, F.desc("position")
        )
        .filter(F.col("value").contains("context."))
        .withColumn(
            "terms",
            F.when(
                is_resolvable, F.regexp_extract_all("value", F.lit(term_pattern), 0)
            ),
        )
        .select(
            *setting_key,
            "parameter_field",
            F.posexplode_outer("terms").alias("at", "term"),
        )
        .withColumn(
            "variable_name", F.when(~is_literal, F.substring_index("term", ".", -1))
        )
    )

    contexts = explode_elements(documents, "own_contexts", "context").dropna(
        subset="context_name"
    )
    variable_key = ["file_path", "context_name", "variable_name"]
    declarations = unnest(contexts, "context_own_variables", "variable")
    variables = first_per_key(declarations, variable_key, F.desc("position"))

    term_value = F.when(is_literal, decode_java_string(F.col("term"))).otherwise(
        F.col("variable_value")
    )
    is_secret = (F.col("parameter_field") == "PASSWORD") | (
        F.col("variable_type") == "id_Password"
    )
    status = (
        F.when(F.count("term") == 0, "code")
        .when(F.bool_or(F.col("text").isNull()), "unset")
        .when(F.bool_or(is_secret), "secret")
        .otherwise("resolved")
    )
    resolved_value = F.array_join(
        F.sort_array(F.collect_list(F.struct("at", "text")))["text"], ""
    )
    return (
        terms.join(contexts.select("file_path", "context_name").distinct(), "file_path")
        .join(
            variables.select(*variable_key, "variable_type", "variable_value"),
            variable_key,
            "left",
        )
        .withColumn("text", term_value)
        .groupBy(*setting_key, F.col("context_name").alias("environment"))
        .agg(
            status.alias("status"),
            F.when(status == "resolved", resolved_value).alias("resolved_value"),
        )
        .drop("file_path")
    )


def find_hardcoded_settings(parameters: DataFrame) -> DataFrame:
    """Find connection settings that use a hardcoded literal instead of a context variable.

    Such a job connects to the same server in every environment. A literal is a Java string or
    number, or several joined by ``+``; computed expressions are excluded. Password values are
    redacted.
    """
    name = F.col("aud_nameelementnode")
    value = F.col("aud_valueelementnode")
    connection_df = parameters.filter(name.isin(*CONNECTION_PARAMETER_NAMES))
    latest_df = latest_per_key(
        connection_df.filter(F.col("aud_componentvalue").isNotNull()),
        tables.PARAMETERS.key,
    )
    literal_pattern = r"""\s*(?:"(?:[^"\\]++|\\.)*+"|[0-9]++)\s*"""
    is_secret = (name == "PASS") | F.col("aud_field").eqNullSafe("PASSWORD")
    return (
        latest_df.filter(is_not_blank(remove_double_quotes(value)))
        .filter(value.rlike(rf"\A{literal_pattern}(?:\+{literal_pattern})*+\z"))
        .select(
            *JOB,
            F.col("aud_componentvalue").alias("component"),
            name.alias("parameter_name"),
            is_secret.alias("is_secret"),
            F.when(~is_secret, value).alias("literal"),
        )
    )
