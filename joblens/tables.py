"""The data model: the tables other systems supply and the audit tables that ingest fills.

A *component* (``aud_componentvalue``, such as ``tMap_1``) is one node of a job's canvas, and
``aud_componentname`` is its type (``tMap``). ``exec_date`` is the date of the audit run that wrote
a row. ``row_id`` is unique within a table and grows in storage order. A table without a key keeps
the ``run_name`` of each row, so that a run which is done again replaces its own rows.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

JOB = ("nameproject", "namejob")
COMPONENT = (*JOB, "aud_componentvalue")

PLAIN_MAPPER = "tMap"
XML_MAPPER = "tXMLMap"
JOB_CALLER = "tRunJob"

# Columns that serve the upkeep of a table, and say nothing about a job.
BOOKKEEPING = ("row_id", "run_name")

_TYPES = {
    "": StringType(),
    "date": DateType(),
    "flag": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "time": TimestampNTZType(),
}


@dataclass(frozen=True)
class Table:
    """A table's name, columns (``name`` for text, else ``name:type``) and natural key."""

    name: str
    columns: str
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        declared = (column.partition(":") for column in self.columns.split())
        return StructType(
            [StructField(name, _TYPES[kind]) for name, _, kind in declared]
        )

    @property
    def column_names(self) -> list[str]:
        return self.schema.names

    @property
    def owner(self) -> str:
        """The column that names a row's job or context group, by which the table is partitioned.

        The project is left out, since like-named jobs replace each other and go stale together.
        """
        return "namejob" if "namejob" in self.column_names else "namecontextgroup"


# Supplied by other systems and only read here.

WORKSPACE_FILES = Table(
    "workspace_files", "file_path workspace modified_at:time file_text"
)
REGISTRY = Table(
    "audit_jobs", "project_name job_name job_version studio_version job_path job_label"
)
CHANGE_LIST = Table(
    "audit_jobs_delta", "project_name job_name job_version studio_version job_path"
)
EXECUTIONS = Table(
    "aud_taskexecution",
    "execution_id:long generatedprojectname jobname started_at:time ended_at:time run_status",
)
AUDIT_RUNS = Table("executiondate", "lastexecutiondate:time")

# What components hold.

_COMPONENT_ROW = "row_id:long nameproject namejob aud_componentname aud_componentvalue"

NODES = Table(
    "aud_node",
    """nameproject namejob aud_componentvalue aud_componentname aud_componentversion
    aud_offsetlabelx aud_offsetlabely aud_posx aud_posy exec_date:time""",
    key=COMPONENT,
)
PARAMETERS = Table(
    "aud_elementnode",
    f"""{_COMPONENT_ROW} aud_field aud_nameelementnode aud_show:flag aud_valueelementnode
    exec_date:time""",
    key=(*COMPONENT, "aud_nameelementnode"),
)
CLEANED_PARAMETERS = Table("aud_elementnode_filter", PARAMETERS.columns)
PARAMETER_CELLS = Table(
    "aud_elementvaluenode",
    f"""{_COMPONENT_ROW} aud_posx aud_posy aud_typefield aud_elementref aud_valueelementref
    aud_id:int aud_columnname exec_date:time""",
    key=(*COMPONENT, "aud_typefield", "aud_elementref", "aud_id", "aud_columnname"),
)
SCHEMA_COLUMNS = Table(
    "aud_metadata",
    f"""{_COMPONENT_ROW} aud_connector aud_labelconnector aud_namecomponentview aud_columnname
    aud_type aud_sourcetype aud_length aud_originallength aud_precision aud_pattern aud_comment
    aud_defaultvalue aud_key:flag aud_nullable:flag aud_usefulcolumn:flag exec_date:time""",
    key=(*COMPONENT, "aud_connector", "aud_namecomponentview", "aud_columnname"),
)
BUSINESS_COLUMNS = Table(
    "aud_metadata_filter", SCHEMA_COLUMNS.columns, SCHEMA_COLUMNS.key
)
LIBRARIES = Table(
    "aud_library",
    "nameproject namejob aud_componentname aud_typeinput aud_libraryimport exec_date:time",
    key=(*JOB, "aud_componentname", "aud_typeinput"),
)
CHILD_JOB_CALLS = Table(
    "aud_job_fils",
    """nameproject namejob aud_componentname aud_componentvalue aud_field aud_name aud_show:flag
    aud_value exec_date:time""",
    key=(*JOB, "aud_componentname", "aud_componentvalue", "aud_field", "aud_name"),
)
JOBLETS = Table(
    "aud_joblets",
    """nameproject namejob aud_componentname aud_componentvalue aud_field aud_name aud_show
    aud_value exec_date:time""",
    key=(*JOB, "aud_componentname"),
)

# What mappers hold.

MAPPER_INPUTS = Table(
    "aud_inputtable",
    f"""{_COMPONENT_ROW} aud_namerowinput aud_lookupmode aud_matchingmode aud_sizestate
    aud_persistent aud_expressionfilterinput aud_activateexpressionfilterinput:flag
    aud_activatecondensedtool:flag aud_innerjoin:flag aud_namecolumninput aud_type
    aud_expressionjoin aud_operator aud_nullable:flag aud_xpath exec_date:time""",
    key=(*COMPONENT, "aud_namerowinput", "aud_namecolumninput"),
)
MAPPER_OUTPUTS = Table(
    "aud_outputtable",
    f"""{_COMPONENT_ROW} aud_outputname aud_sizestate aud_expressionfilteroutput
    aud_activateexpressionfilter:flag aud_activatecondensedtool:flag aud_reject:flag
    aud_rejectinnerjoin:flag aud_namecolumnoutput aud_type aud_expressionoutput aud_nullable:flag
    aud_xpath exec_date:time""",
    key=(*COMPONENT, "aud_outputname", "aud_namecolumnoutput"),
)
MAPPER_VARIABLES = Table(
    "aud_vartable",
    f"""{_COMPONENT_ROW} aud_var aud_sizestate aud_namevar aud_type aud_expressionvar
    aud_shellmaximized exec_date:time""",
    key=(*COMPONENT, "aud_namevar"),
)
XML_MAPPER_INPUTS = Table(
    "aud_inputtable_xml",
    f"""{_COMPONENT_ROW} aud_namerowinput aud_xpath aud_namecolumninput aud_type
    aud_expressionjoin aud_lookupmode aud_matchingmode aud_expressionfilterinput
    aud_activateexpressionfilterinput:flag aud_activatecondensedtool:flag lookup activateglobalmap
    filterincomingconnections filteroutgoingconnections lookupincomingconnections
    lookupoutgoingconnections outgoingconnections exec_date:time""",
    key=(*COMPONENT, "aud_namerowinput", "aud_xpath"),
)
XML_MAPPER_OUTPUTS = Table(
    "aud_outputtable_xml",
    f"""{_COMPONENT_ROW} aud_xpath aud_outputname aud_namecolumnoutput aud_type
    aud_expressionoutput aud_expressionfilteroutput aud_activateexpressionfilter:flag
    aud_activatecondensedtool:flag incomingconnections filteroutgoingconnections
    filterincomingconnections exec_date:time""",
    key=(*COMPONENT, "aud_xpath"),
)
XML_MAPPER_VARIABLES = Table(
    "aud_vartable_xml",
    f"""{_COMPONENT_ROW} aud_var aud_sizestate aud_namevar aud_type aud_expressionvar
    exec_date:time run_name""",
)

# The supplied mapper tables mix both mapper types; ingest keeps XML mappers in twin tables.
XML_TWINS = {
    MAPPER_INPUTS: XML_MAPPER_INPUTS,
    MAPPER_OUTPUTS: XML_MAPPER_OUTPUTS,
    MAPPER_VARIABLES: XML_MAPPER_VARIABLES,
}

# What jobs hold outside their components.

CONNECTIONS = Table(
    "aud_connectioncomponent",
    """row_id:long nameproject namejob aud_sourcecomponent aud_targetcomponent aud_connectorname
    aud_labelrow aud_linestyle aud_metaname aud_offsetlabelx aud_offsetlabely aud_outputid
    aud_field aud_name aud_value aud_show:flag exec_date:time""",
    key=(*JOB, "aud_sourcecomponent", "aud_targetcomponent", "aud_name"),
)
JOB_PARAMETERS = Table(
    "aud_bigdata",
    "nameproject namejob aud_field aud_name aud_show aud_value exec_date:time",
    key=(*JOB, "aud_field", "aud_name"),
)
JOB_PARAMETER_CELLS = Table(
    "aud_bigdata_elementvalue",
    "nameproject namejob aud_name aud_elementref aud_value exec_date:time",
    key=(*JOB, "aud_name", "aud_elementref", "aud_value"),
)
RUN_SETTINGS = Table(
    "aud_elementparameter",
    "nameproject namejob aud_name aud_field aud_show:flag aud_value exec_date:time",
    key=(*JOB, "aud_name"),
)
ROUTINES = Table(
    "aud_routines",
    "nameproject namejob aud_idroutine aud_nameroutine exec_date:time",
    key=(*JOB, "aud_idroutine"),
)
SUBJOBS = Table(
    "aud_subjobs",
    "nameproject namejob aud_name aud_value exec_date:time",
    key=(*JOB, "aud_name", "aud_value"),
)
JOB_DOCS = Table(
    "aud_docjobs",
    "nameproject namejob purpose description version statuscode item displayname",
    key=JOB,
)
SCREENSHOTS = Table(
    "aud_screenshot",
    "nameproject namejob cle screenshot_value width:long height:long exec_date:time",
    key=(*JOB, "cle"),
)

# Context groups: sets of variables that jobs share, with one value per environment.

CONTEXT_VARIABLES = Table(
    "aud_contextjob",
    """nameproject namejob aud_environmentcontext aud_namecontext aud_prompt aud_promptneeded:flag
    aud_typecontext aud_valuecontext aud_repositorycontextid exec_date:time""",
    key=(*JOB, "aud_environmentcontext", "aud_namecontext"),
)
CONTEXT_GROUP_DETAILS = Table(
    "aud_contextgroupdetail",
    "nameproject namecontextgroup aud_namecontext aud_commentcontext exec_date:time",
    key=("nameproject", "namecontextgroup", "aud_namecontext"),
)
CONTEXT_GROUP_DOCS = Table(
    "aud_doccontextgroup",
    """nameproject namecontextgroup purpose description version statuscode item displayname
    property_id""",
    key=("nameproject", "namecontextgroup"),
)

# The audit tables that come with the supplied tables, as earlier audits left them.
STORED_TABLES = (
    PARAMETERS,
    PARAMETER_CELLS,
    SCHEMA_COLUMNS,
    MAPPER_INPUTS,
    MAPPER_OUTPUTS,
    MAPPER_VARIABLES,
    CONNECTIONS,
)
EXTERNAL_LISTS = (REGISTRY, CHANGE_LIST, EXECUTIONS, AUDIT_RUNS)
SUPPLIED_TABLES = (WORKSPACE_FILES, *EXTERNAL_LISTS, *STORED_TABLES)
