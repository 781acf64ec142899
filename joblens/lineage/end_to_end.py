"""End-to-end column lineage from the tables and files that jobs write back to those they read.

Columns are traced upstream from *port* to port. A port is a set of columns on a component: its
single schema or, in a mapper, each output table and the variables.

* Mappers derive columns from their expressions, aggregators from their configuration records, and
  row-level Java code from its assignments, including through local variables.
* All other components pass their schema columns through by name.
* A reader with a query reads the columns it selects, resolved through subqueries and unions. Other
  readers read their configured table or file.
* Only value dependencies are traced: filters and join conditions select rows and are not sources.
* Deactivated components move no data, and only the latest stored row per key is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.analysis.datasets import extract_component_datasets
from joblens.analysis.queries import queried_columns
from joblens.functions.text import ascii_lower, is_not_blank, remove_double_quotes
from joblens.ingest.upkeep import is_deactivation_parameter
from joblens.lineage.aggregates import build_aggregation_lineage
from joblens.lineage.mappers import MAPPER_KEY, OUTPUT_KEY, VARIABLE_KEY, Mappers
from joblens.lineage.row_code import trace_code_sources, is_constant
from joblens.lineage.transitive import build_dependency_edges
from joblens.operators.graph import reachable
from joblens.operators.merge import delete_matching, mark_matching, union_all
from joblens.operators.partitioning import tiled_join
from joblens.operators.snapshots import run_concurrently, snapshot
from joblens.operators.windows import latest_per_key
from joblens.tables import COMPONENT_KEY, JOB, PARAMETERS, PLAIN_MAPPER, XML_MAPPER

TRACED = "traced"
CONSTANT = "constant"
UNRESOLVED = "unresolved"

_SCHEMA_PORT = ""
# A node nested in a document column has a path like out1.body:/trip/id and belongs to that column.
_DOCUMENT_COLUMN_PATTERN = r"\A[^/:.]+\.([^/:]+):"


def _column_node(component: str, port: Column | str, column: Column | str) -> Column:
    node = F.struct(*JOB, component, F.lit(port), column)
    return node.cast(
        "struct<nameproject string, namejob string, component string, port string, name string>"
    )


def _dataset_column_node(column: str) -> Column:
    """Build the node for a dataset column. Table columns are case-insensitive, as in SQL."""
    name = F.when(F.col("dataset_kind") == "TABLE", ascii_lower(column)).otherwise(
        F.col(column)
    )
    node = F.struct("nameproject", "dataset_kind", "dataset", name)
    return node.cast(
        "struct<nameproject string, kind string, dataset string, name string>"
    )


def _get_incoming_flows(connections: DataFrame, mappers: Mappers) -> DataFrame:
    """Return the ``label``, ``sender`` and ``sender_port`` of each flow into a ``component``."""
    flows = (
        connections.filter(F.col("aud_connectorname") == "FLOW")
        .filter(F.col("aud_sourcecomponent").isNotNull())
        .select(*JOB, "aud_targetcomponent", "aud_labelrow", "aud_sourcecomponent")
        .toDF(*MAPPER_KEY, "label", "sender")
        .distinct()
    )
    source_mappers = mappers.outputs.select(*MAPPER_KEY).toDF(*JOB, "sender")
    port = F.when(F.col("from_mapper"), F.concat(F.lit("out:"), "label")).otherwise(
        _SCHEMA_PORT
    )
    return mark_matching(flows, source_mappers, "from_mapper").withColumn(
        "sender_port", port
    )


def _build_mapper_edges(
    mappers: Mappers, flows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges for mapper expressions and the terminal nodes for constant expressions."""
    document_column = F.nullif(
        F.regexp_extract("xpath", _DOCUMENT_COLUMN_PATTERN, 1), F.lit("")
    )
    outputs = latest_per_key(mappers.outputs, [*OUTPUT_KEY, "xpath"]).withColumn(
        "output_column", F.coalesce(document_column, "output_column")
    )
    variables = latest_per_key(mappers.variables, VARIABLE_KEY)

    def port(is_output: Column | bool, table: str) -> Column:
        return F.concat(F.when(F.lit(is_output), "out:").otherwise("var:"), table)

    input_flows = flows.withColumns(
        {"field_table": F.col("label"), "is_input": F.lit(True)}
    )
    # An input with no incoming flow points to a node with a null component, which stays unresolved.
    input_node = _column_node("sender", F.col("sender_port"), "field_column")
    variable_node = _column_node(
        "component", port(False, "field_table"), "field_column"
    )
    derived_node = _column_node(
        "component", port(F.col("is_output"), "target_table"), "target_column"
    )
    edges = (
        build_dependency_edges(mappers, outputs, variables)
        .join(input_flows, [*MAPPER_KEY, "field_table", "is_input"], "left")
        .select(
            derived_node.alias("source"),
            F.when(F.col("is_input"), input_node)
            .otherwise(variable_node)
            .alias("target"),
        )
    )
    constant_outputs = outputs.filter(is_constant("expression")).select(
        _column_node("component", port(True, "output_table"), "output_column").alias(
            "node"
        )
    )
    constant_variables = variables.filter(is_constant("expression")).select(
        _column_node(
            "component", port(False, "variable_table"), "variable_column"
        ).alias("node")
    )
    constants = constant_outputs.unionByName(constant_variables)
    return edges, constants.withColumn("status", F.lit(CONSTANT))


def _build_non_mapper_edges(
    columns: DataFrame, cells: DataFrame, row_code: DataFrame, flows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the Java, aggregator and pass-through edges, and the terminal nodes in Java code."""
    assigned_columns, sources = trace_code_sources(row_code)
    sources = snapshot(sources).rows
    is_unresolved = F.col("input_column").isNull()
    output_node = _column_node("component", _SCHEMA_PORT, "output_column")
    node = output_node.alias("node")
    terminals = union_all(
        assigned_columns.select(node, F.lit(CONSTANT).alias("status")),
        sources.filter(is_unresolved).select(
            node, F.lit(UNRESOLVED).alias("status"), F.lit("java").alias("lost_in")
        ),
    )
    java_components = row_code.select(*COMPONENT_KEY).toDF(*MAPPER_KEY)

    component_type = F.col("aud_componentname")
    is_transform = component_type.isin(
        PLAIN_MAPPER, XML_MAPPER
    ) | component_type.startswith("tAggregate")
    lineage_columns = [*MAPPER_KEY, "input_column", "output_column"]
    lineage = (
        delete_matching(columns.filter(~is_transform.eqNullSafe(True)), java_components)
        .select(*MAPPER_KEY, "column_name", "column_name")
        .toDF(*lineage_columns)
        .unionByName(build_aggregation_lineage(cells).select(*lineage_columns).dropna())
        .unionByName(sources.filter(~is_unresolved).select(*lineage_columns))
        .distinct()
    )
    edges = tiled_join(snapshot(lineage).rows, flows, MAPPER_KEY).select(
        output_node.alias("source"),
        _column_node("sender", F.col("sender_port"), "input_column").alias("target"),
    )
    return edges, terminals


def _classify_reader_columns(
    dataset_columns: DataFrame, queries: DataFrame, columns: DataFrame
) -> DataFrame:
    """Classify each reader column as traced to a ``stored`` column, constant or unresolved."""
    without_query = delete_matching(dataset_columns, queries.select(*MAPPER_KEY))
    known_columns = without_query.filter(F.col("dataset_kind") == "TABLE").select(
        "nameproject", "dataset", ascii_lower("column_name").alias("source_column")
    )
    selected = queried_columns(
        queries, columns.select(*MAPPER_KEY, "column_name"), known_columns
    )
    reader_columns = (
        without_query.filter(F.col("reads"))
        .withColumn("source_column", F.col("column_name"))
        .unionByName(
            selected.withColumn("dataset_kind", F.lit("TABLE")),
            allowMissingColumns=True,
        )
    )
    has_dataset = F.col("dataset").isNotNull()
    status = (
        F.when(has_dataset, TRACED)
        .when(F.col("is_constant"), CONSTANT)
        .otherwise(UNRESOLVED)
    )
    return reader_columns.select(
        _column_node("component", _SCHEMA_PORT, "column_name").alias("node"),
        status.alias("status"),
        F.when(has_dataset, _dataset_column_node("source_column")).alias("stored"),
        F.when(status == UNRESOLVED, "query").alias("lost_in"),
    )


def _trace_sources_within_jobs(
    written: DataFrame, edges: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Return each ``written`` column with the ``status`` and ``stored`` column of its terminals."""
    reachable_nodes = reachable(
        written.select(
            F.struct("written.nameproject", "written.namejob").alias("scope"),
            F.col("written").alias("origin"),
            F.col("written").alias("node"),
        ),
        edges.withColumn("scope", F.struct("source.nameproject", "source.namejob")),
    )
    # A non-terminal node with no outgoing edges is unresolved.
    inner_nodes = edges.select(
        F.col("source").alias("node"), F.lit(CONSTANT).alias("status")
    )
    node_statuses = terminals.unionByName(
        inner_nodes, allowMissingColumns=True
    ).distinct()
    location = F.when(F.col("node.port") != _SCHEMA_PORT, "mapper").otherwise("flow")
    lost_in = F.when(F.col("status").isNull(), location).otherwise(F.col("lost_in"))
    locations = F.array_join(F.sort_array(F.collect_set("lost_in")), ",")
    sources = (
        reachable_nodes.join(node_statuses, "node", "left")
        .select(
            F.col("origin").alias("written"),
            F.coalesce("status", F.lit(UNRESOLVED)).alias("status"),
            "stored",
            lost_in.alias("lost_in"),
        )
        .filter(F.col("status") != CONSTANT)
        .groupBy("written", "status", "stored")
        .agg(F.nullif(locations, F.lit("")).alias("lost_in"))
    )
    return written.join(sources, "written", "left").fillna({"status": CONSTANT})


def _link_across_jobs(traced: DataFrame, expanded: bool) -> DataFrame:
    """Link the ``traced`` columns and the dataset columns they read to each upstream ``node``."""
    # Traverse upstream once per dataset column, regardless of how many components read it.
    scope = F.col("stored.nameproject").alias("scope")
    source_node = F.col("stored")
    upstream = reachable(
        traced.select(scope, source_node.alias("origin"), source_node.alias("node")),
        traced.select(
            scope, F.col("fills").alias("source"), source_node.alias("target")
        ),
    )
    if expanded:
        upstream = snapshot(upstream.withColumnRenamed("origin", "stored")).rows
        return (
            tiled_join(traced, upstream, ["stored"])
            .groupBy("written", "fills", "node")
            .agg((F.min("distance") + 1).alias("jobs_crossed"))
        )
    return union_all(
        traced.select(
            "written",
            "fills",
            source_node.alias("node"),
            F.lit(1).alias("jobs_crossed"),
        ),
        upstream.filter(F.col("distance") > 0).select(
            F.col("origin").alias("fills"),
            "node",
            F.col("distance").alias("jobs_crossed"),
        ),
    )


def trace_written_column_sources(
    parameters: DataFrame,
    cells: DataFrame,
    schema_columns: DataFrame,
    connections: DataFrame,
    mappers: Mappers,
    *,
    expanded: bool = False,
) -> DataFrame:
    """Trace each written column to its source dataset columns, within its job and upstream of it.

    Each written column gets one row per source read by its own job. If upstream jobs in the project
    wrote that source, its lineage is listed once, regardless of how many jobs read it, in rows with
    that source as the target and a null job and component. A table with w writers and r readers
    therefore produces O(w + r) rows. With ``expanded``, the upstream lineage is instead repeated
    for every written column, producing O(w * r) rows.

    All of these rows have the ``status`` traced. ``jobs_crossed`` is the minimum number of jobs
    between source and target, and ``is_original`` flags sources that no job in the project writes.
    Dataset column names are lowercased for tables.

    A column that cannot be fully traced within its job gets an unresolved row, and one that depends
    on no column gets a constant row. Both have null source columns. ``lost_in`` lists where tracing
    failed: in a reader's ``query``, in ``java`` code, at a ``mapper`` column without a usable
    expression, or in a ``flow`` that does not contain the column.
    """
    component_type = F.col("aud_componentname")
    param_name = F.col("aud_nameelementnode")
    settings = snapshot(
        latest_per_key(
            parameters.filter(param_name.isin("ACTIVATE", "QUERY")), PARAMETERS.key
        )
        .withColumns(
            {
                "component": F.col("aud_componentvalue"),
                "is_off": is_deactivation_parameter(),
            }
        )
        .select(
            *MAPPER_KEY,
            component_type,
            param_name,
            "is_off",
            F.col("aud_valueelementnode").alias("value"),
        )
    ).rows
    deactivated = settings.filter(F.col("is_off")).select(*MAPPER_KEY)
    row_code = parameters.filter(
        (param_name == "CODE") & (component_type == "tJavaRow")
    )
    queries = settings.filter(
        (param_name == "QUERY")
        & component_type.contains("Input")
        & is_not_blank(remove_double_quotes("value"))
    ).select(*MAPPER_KEY, F.col("value").alias("query"))

    schemas = (
        schema_columns.filter(F.col("aud_connector") == "FLOW")
        .filter(F.col("aud_columnname").isNotNull())
        .select(*JOB, "aud_componentvalue", component_type, "aud_columnname")
        .toDF(*MAPPER_KEY, "aud_componentname", "column_name")
    )
    spark = parameters.sparkSession
    flows, columns, datasets = run_concurrently(
        spark,
        lambda: snapshot(
            delete_matching(_get_incoming_flows(connections, mappers), deactivated)
        ).rows,
        lambda: snapshot(delete_matching(schemas.distinct(), deactivated)).rows,
        lambda: snapshot(extract_component_datasets(parameters)).rows,
    )
    dataset_columns = datasets.join(columns, list(MAPPER_KEY))

    def materialize(*dfs: DataFrame) -> list[DataFrame]:
        return [snapshot(df).rows for df in dfs]

    (
        (mapper_edges, mapper_terminals),
        (other_edges, code_terminals),
        (reader_terminals,),
    ) = run_concurrently(
        spark,
        lambda: materialize(*_build_mapper_edges(mappers, flows)),
        lambda: materialize(*_build_non_mapper_edges(columns, cells, row_code, flows)),
        lambda: materialize(
            _classify_reader_columns(dataset_columns, queries, columns)
        ),
    )
    edges = union_all(mapper_edges, other_edges)
    terminals = union_all(reader_terminals, mapper_terminals, code_terminals)
    written = dataset_columns.filter(~F.col("reads")).select(
        _column_node("component", _SCHEMA_PORT, "column_name").alias("written"),
        _dataset_column_node("column_name").alias("fills"),
    )
    job_lineage = snapshot(
        _trace_sources_within_jobs(written.distinct(), edges, terminals)
    ).rows

    is_traced = F.col("status") == TRACED
    target_nodes = job_lineage.select(F.col("fills").alias("node"))
    return (
        mark_matching(
            _link_across_jobs(job_lineage.filter(is_traced), expanded),
            target_nodes,
            "is_written",
        )
        .withColumn("status", F.lit(TRACED))
        .unionByName(job_lineage.filter(~is_traced), allowMissingColumns=True)
        .select(
            "fills.nameproject",
            "written.namejob",
            "written.component",
            F.col("fills.kind").alias("target_kind"),
            F.col("fills.dataset").alias("target_dataset"),
            F.coalesce("written.name", "fills.name").alias("target_column"),
            F.col("node.kind").alias("source_kind"),
            F.col("node.dataset").alias("source_dataset"),
            F.col("node.name").alias("source_column"),
            "jobs_crossed",
            (~F.col("is_written")).alias("is_original"),
            "status",
            "lost_in",
        )
    )
