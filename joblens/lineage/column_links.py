"""Column-level lineage across the connections of a job.

A row flow exposes the columns of one source schema to its target component as ``label.name``. How
the target's columns derive from these inputs depends on its type. Mappers reference them in
expressions, aggregators and row-wise Java components map them by name, and all other components
pass them through.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.lineage.aggregates import build_aggregation_lineage
from joblens.lineage.mappers import MAPPER_KEY
from joblens.lineage.row_code import build_code_column_lineage
from joblens.operators.graph import reachable
from joblens.operators.mentions import join_mentions
from joblens.operators.partitioning import tiled_join
from joblens.operators.snapshots import snapshot
from joblens.tables import COMPONENT_KEY, JOB, PLAIN_MAPPER, XML_MAPPER

_TARGET_COLUMN_KEY = [*MAPPER_KEY, "to_schema", "to_column"]


def _resolve_output_fields(
    input_columns: DataFrame, outputs: DataFrame, variables: DataFrame
) -> DataFrame:
    """Find every ``field`` that each mapper output column references, directly or via variables."""
    # A node with a path like out1.body:/trip/id belongs to the document column "body".
    table_prefix = F.concat("aud_outputname", F.lit("."))
    relative_path = F.substring(
        "aud_xpath", F.length(table_prefix) + 1, F.length("aud_xpath")
    )
    document_column = F.when(
        F.col("aud_xpath").startswith(table_prefix),
        F.nullif(F.regexp_extract(relative_path, r"\A([^:]+):", 1), F.lit("")),
    )
    output_expressions = outputs.select(
        *COMPONENT_KEY,
        "aud_outputname",
        F.coalesce(document_column, "aud_namecolumnoutput"),
        "aud_expressionoutput",
    ).toDF(*_TARGET_COLUMN_KEY, "expression")
    variable_expressions = variables.select(
        *COMPONENT_KEY,
        F.concat("aud_var", F.lit("."), "aud_namevar"),
        "aud_expressionvar",
    ).toDF(*MAPPER_KEY, "variable", "expression")

    fields = input_columns.select(
        *MAPPER_KEY, "field", F.lit(False).alias("names_variable")
    ).union(variable_expressions.select(*MAPPER_KEY, "variable", F.lit(True)))
    expressions = output_expressions.dropna().unionByName(
        variable_expressions.dropna(), allowMissingColumns=True
    )
    references = snapshot(
        join_mentions(
            fields.dropna(),
            expressions,
            MAPPER_KEY,
            F.col("field"),
            "expression",
            whole_word=True,
        ).drop("expression")
    ).rows
    output_refs = references.filter(F.col("variable").isNull())
    is_variable_ref = F.col("names_variable")
    scope = F.struct(*MAPPER_KEY).alias("scope")
    node = F.struct(*MAPPER_KEY, "field")
    # Only variables have outgoing edges, so direct input references can skip the graph traversal.
    transitive_refs = reachable(
        output_refs.filter(is_variable_ref).select(
            scope, F.struct(*_TARGET_COLUMN_KEY).alias("origin"), node.alias("node")
        ),
        references.filter(F.col("variable").isNotNull()).select(
            scope,
            F.struct(*MAPPER_KEY, F.col("variable").alias("field")).alias("source"),
            node.alias("target"),
        ),
    )
    direct_refs = output_refs.filter(~is_variable_ref).select(
        *_TARGET_COLUMN_KEY, "field"
    )
    return direct_refs.unionByName(transitive_refs.select("origin.*", "node.field"))


def build_column_links(
    parameters: DataFrame,
    cells: DataFrame,
    schema_columns: DataFrame,
    connections: DataFrame,
    outputs: DataFrame,
    variables: DataFrame,
) -> DataFrame:
    """Build one lineage edge per source column (``from_``) and target column (``to_``) it feeds.

    Only value lineage is tracked: filters and join conditions create no edges. Older rows and
    inactive components are included. A column takes its component type from its latest row, and has
    no incoming edges if that type is null. Columns with no component, schema or name are excluded.
    """
    column_key = [*COMPONENT_KEY, "aud_namecomponentview", "aud_columnname"]
    columns = snapshot(
        schema_columns.filter(F.col("aud_connector") == "FLOW")
        .dropna(subset=column_key)
        .groupBy(*column_key)
        .agg(F.max_by("aud_componentname", "row_id"))
        .toDF(*_TARGET_COLUMN_KEY, "kind")
    ).rows
    flows = snapshot(
        connections.filter(F.col("aud_connectorname") == "FLOW")
        .select(
            *JOB,
            "aud_sourcecomponent",
            "aud_metaname",
            "aud_targetcomponent",
            "aud_labelrow",
        )
        .toDF(*JOB, "from_component", "from_schema", "component", "label")
        .dropna(subset=["from_component", "from_schema", "component"])
        .distinct()
    ).rows
    source_columns = columns.drop("kind").toDF(
        *JOB, "from_component", "from_schema", "from_column"
    )
    input_columns = snapshot(
        tiled_join(
            flows, source_columns, [*JOB, "from_component", "from_schema"]
        ).withColumn("field", F.concat("label", F.lit("."), "from_column"))
    ).rows

    component_type = F.col("kind")
    is_mapper = component_type.isin(PLAIN_MAPPER, XML_MAPPER)
    is_aggregator = component_type.startswith("tAggregate")
    is_code = component_type == "tJavaRow"
    mapper_columns = columns.filter(is_mapper).join(
        _resolve_output_fields(input_columns, outputs, variables), _TARGET_COLUMN_KEY
    )
    column_mappings = (
        build_aggregation_lineage(cells)
        .withColumn("is_code", F.lit(False))
        .drop("function_name")
        .unionByName(
            build_code_column_lineage(parameters).withColumn("is_code", F.lit(True))
        )
        .withColumnsRenamed(
            {"input_column": "from_column", "output_column": "to_column"}
        )
    )
    computed_columns = (
        columns.filter(is_aggregator | is_code)
        .withColumn("is_code", is_code)
        .join(column_mappings, [*MAPPER_KEY, "to_column", "is_code"])
        .drop("is_code")
    )
    passthrough_columns = columns.filter(
        ~(is_mapper | is_aggregator | is_code)
    ).withColumn("from_column", F.col("to_column"))

    # Mappers join on the qualified ``label.name``; all other components join on the column name.
    links_by_field = mapper_columns.join(input_columns, [*MAPPER_KEY, "field"])
    links_by_name = computed_columns.unionByName(passthrough_columns).join(
        input_columns, [*MAPPER_KEY, "from_column"]
    )
    return (
        links_by_field.unionByName(links_by_name)
        .select(
            *JOB,
            "from_component",
            "from_schema",
            "from_column",
            F.col("component").alias("to_component"),
            "to_schema",
            "to_column",
        )
        .distinct()
    )
