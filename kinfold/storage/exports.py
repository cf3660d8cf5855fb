"""Export DataFrames as downloadable files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

# Spark's defaults escape quotes with a backslash and trim cells; spreadsheets expect neither.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write RFC 4180 CSV files with a header to a new folder, serializing arrays as JSON.

    Sort order is preserved when the files are read in filename order.
    """
    json_columns = {
        name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_columns).write.options(**CSV_OPTIONS).csv(output_dir)
