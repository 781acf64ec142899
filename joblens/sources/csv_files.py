"""CSV support: lossless table exports and parsing of settings files with per-file headers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from joblens.operators.constraints import REJECT_REASON, reject_where
from joblens.sources.warehouse import SUCCESS_MARKER_OPTIONS, Warehouse

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# A quote opens quoted text only at the start of a field; a lone carriage return is literal data.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def export_csv(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Write UTF-8 CSV files with headers, atomically replacing any previous export of ``name``.

    Null is written as an empty field and the empty string as ``""``.
    """
    df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
        warehouse.next_folder(name, "csv")
    )


def read_exported_csv(warehouse: Warehouse, name: str, schema: StructType) -> DataFrame:
    """Read the latest export, preserving every value exactly as written."""
    # Spark substitutes nullValue for empty fields, then converts all fields equal to it to null.
    # The default would also nullify quoted empty strings, so use a random sentinel instead.
    reader = warehouse.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.csv(warehouse.current_folders(name))


def _unescape(field: Column) -> Column:
    quoted_text = F.replace(
        F.regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    return F.concat(quoted_text, F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", ""))


def _split_fields(record: Column | str) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(raw_fields, _unescape)


def parse_csv_with_header(
    files_df: DataFrame, text_column: str, columns: Sequence[str]
) -> DataFrame:
    """Parse CSV text into records, mapping fields to ``columns`` using each file's header.

    Spark's CSV reader assumes one column order for all files, but the order varies between these.
    Columns missing from a header are null. Records with the wrong field count are rejected, as are
    all lines of a file with duplicate or unknown header names. ``record`` holds the raw line.
    """
    passthrough_columns = [
        column for column in files_df.columns if column != text_column
    ]
    lines = F.array_remove(
        F.regexp_extract_all(text_column, F.lit(_RECORD_PATTERN), 1), ""
    )
    records_df = (
        files_df.select(*passthrough_columns, lines.alias("lines"))
        .withColumn("header", _split_fields(F.get("lines", 0)))
        .select(
            *passthrough_columns,
            "header",
            F.posexplode("lines").alias("line", "record"),
        )
        .withColumn("fields", _split_fields("record"))
    )
    known_columns = F.array_intersect("header", F.lit(list(columns)))
    records_df = reject_where(
        records_df, F.size(known_columns) != F.size("header"), "bad_header"
    )
    records_df = reject_where(
        records_df, F.size("fields") != F.size("header"), "field_count"
    )
    value_columns = (
        F.get("fields", F.array_position("header", column).cast("int") - 1).alias(
            column
        )
        for column in columns
    )
    return records_df.filter(
        (F.col("line") > 0) | F.col(REJECT_REASON).isNotNull()
    ).select(*passthrough_columns, *value_columns, "record", REJECT_REASON)
