"""Parse job-server and scheduler settings from the CSV files in an export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.sources.csv_files import parse_csv_with_header
from joblens.tables import Table

SETTING_COLUMNS = ("host", "setting", "setting_value", "remark")
# Maps each file name prefix to its destination table.
SETTING_TABLES = {
    prefix: Table(
        f"aud_{prefix}_settings", f"target file_path {' '.join(SETTING_COLUMNS)}"
    )
    for prefix in ("jobserver", "scheduler")
}


def parse_settings(files: DataFrame, target: str) -> DataFrame:
    """Parse the ``<target>_*.csv`` files under ``conf``, returning accepted and rejected rows."""
    target_files = files.filter(
        (F.split_part("file_path", F.lit("/"), F.lit(2)) == "conf")
        & F.substring_index("file_path", "/", -1).startswith(f"{target}_")
        & F.col("file_path").endswith(".csv")
    )
    tagged_files = target_files.select(
        F.lit(target).alias("target"), "file_path", "file_text"
    )
    return parse_csv_with_header(tagged_files, "file_text", SETTING_COLUMNS)
