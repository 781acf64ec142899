"""Column lineage through custom Java code that maps an ``input_row`` to an ``output_row``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblens.functions.text import WORD_PATTERN, WORD_CHARACTERS
from joblens.lineage.mappers import MAPPER_KEY
from joblens.operators.graph import reachable
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import latest_per_key
from joblens.tables import COMPONENT_KEY

_LITERAL_OR_COMMENT = (
    r"""(?s)"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|//[^\r\n]*|/\*.*?(?:\*/|\z)"""
)
# Matches an input or output row column or a local variable, but not members of other objects.
_IDENTIFIER = rf"(?<![{WORD_CHARACTERS}.])((?:(?:input|output)_row\.)?{WORD_PATTERN})"
# Capture the right-hand side in a lookahead, since it may contain further assignments.
_ASSIGNMENT = rf"{_IDENTIFIER}\s*(?:[-+*/%&|^]|<<|>>>?)?=(?!=)(?=([^;]*))"
# Java tokens that reference no column: context variables, calls, casts, numbers and reserved words.
_NON_COLUMN_TOKEN = (
    rf"\bcontext\.{WORD_PATTERN}|(?:\b\p{{Lu}}\w*+)?\.{WORD_PATTERN}\s*\(|\bnew\s+{WORD_PATTERN}|\b[0-9]\w*+"
    r"|\((?:\p{Lu}\w*+|int|long|short|byte|char|float|double|boolean)\)|\b(?:null|true|false)\b"
)


def is_constant(expression: Column | str) -> Column:
    """Check that a Java expression has no identifier that could hold a column value."""
    code = F.regexp_replace(expression, _LITERAL_OR_COMMENT, " ")
    return (
        ~F.regexp_replace(code, _NON_COLUMN_TOKEN, " ")
        .rlike(r"[\p{L}_]")
        .eqNullSafe(True)
    )


def build_code_column_lineage(parameters: DataFrame) -> DataFrame:
    """Map each ``output_column`` assigned in the latest ``tJavaRow`` code to every
    ``input_column`` it derives from, or to null if there is none.

    Values are traced through local variables and other output columns. All earlier assignments are
    included, in any branch and even if overwritten. Enclosing conditions are not sources.
    """
    outputs, sources = trace_code_sources(parameters)
    return outputs.join(sources.dropna(), outputs.columns, "left")


def trace_code_sources(parameters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each component's assigned output columns and their mapping to input columns.

    A null ``input_column`` means the code reads an identifier it has not assigned, such as a
    variable from another component, so the source is unknown.
    """
    scripts = parameters.filter(
        (F.col("aud_componentname") == "tJavaRow")
        & (F.col("aud_nameelementnode") == "CODE")
        & F.col("aud_componentvalue").isNotNull()
    )
    code = F.regexp_replace("aud_valueelementnode", _LITERAL_OR_COMMENT, " ")
    lhs, rhs = (
        F.regexp_extract_all(code, F.lit(_ASSIGNMENT), group) for group in (1, 2)
    )
    operands = F.arrays_zip(lhs.alias("name"), rhs.alias("right"))
    assignments = (
        latest_per_key(scripts, COMPONENT_KEY)
        .select(
            F.struct(*COMPONENT_KEY).alias("scope"),
            F.posexplode(operands).alias("at", "sides"),
        )
        .select("scope", "at", "sides.*")
    )
    identifier = F.explode(
        F.array_distinct(F.regexp_extract_all("right", F.lit(_IDENTIFIER)))
    )
    value_names = F.regexp_extract_all(
        F.regexp_replace("right", _NON_COLUMN_TOKEN, " "), F.lit(_IDENTIFIER)
    )
    references = assignments.withColumn("values", value_names).withColumn(
        "name", identifier
    )
    is_value = F.array_contains("values", F.col("name"))
    # Link each reference or assignment to the identifier's previous assignment, so that all earlier
    # assignments are reachable.
    preceding_window = Window.partitionBy("scope", "name").orderBy("at")
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    occurrences = snapshot(
        assignments.select("scope", "at", "name", F.lit(True), F.lit(False))
        .union(references.select("scope", "at", "name", F.lit(False), is_value))
        .toDF("scope", "at", "name", "assigns", "is_value")
        .withColumn(
            "previous",
            F.max(F.when(F.col("assigns"), F.col("at"))).over(preceding_window),
        )
        .withColumn("node", F.struct("scope", "at"))
        .withColumn("column", F.substring_index("name", ".", -1))
    ).rows

    outputs = occurrences.filter(
        F.col("assigns") & F.col("name").startswith("output_row.")
    ).select("scope", F.struct("scope", "column").alias("origin"), "node")
    edges = occurrences.filter(F.col("previous").isNotNull()).select(
        "scope",
        F.col("node").alias("source"),
        F.struct("scope", F.col("previous").alias("at")).alias("target"),
    )
    is_input = ~F.col("assigns") & F.col("name").startswith("input_row.")
    source_nodes = occurrences.filter(
        is_input | (F.col("is_value") & F.col("previous").isNull())
    ).select("node", F.when(is_input, F.col("column")).alias("input_column"))
    sources = reachable(outputs, edges).join(source_nodes, "node")
    output_key = [*MAPPER_KEY, "output_column"]
    return (
        outputs.select("origin.scope.*", "origin.column").toDF(*output_key).distinct(),
        sources.select("origin.scope.*", "origin.column", "input_column")
        .toDF(*output_key, "input_column")
        .distinct(),
    )
