"""Column-level lineage for the SQL queries of input components.

``select_list_sources`` reports the source columns of each select list, and ``queried_columns``
traces an input component's schema through them. Ambiguous references, such as an unqualified
column name that could belong to several joined tables, are not assigned a source table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from joblens.functions.text import ascii_lower, flatten_literal
from joblens.operators.merge import union_all
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import first_per_key
from joblens.tables import COMPONENT_KEY

# Placeholder for dynamic SQL fragments that Java code concatenates into a query.
_DYNAMIC_SQL_PLACEHOLDER = "__spliced"


def _java_string_to_sql(java_string: Column) -> Column:
    """Convert a Java string to lower-case SQL, removing ``+`` only where it joins Java strings."""
    concatenated = F.regexp_replace(
        java_string, r'\+(?=\s*")|(?<=[^\\]")\s*\+|\\[nrt]', " "
    )
    return ascii_lower(F.translate(concatenated, '"`\\', ""))
