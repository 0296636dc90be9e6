"""Read and write CSV files in the format that reporting tools expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from martwright.sources.tables import to_ddl

# Quotes are escaped by doubling (RFC 4180). An explicit line separator preserves line breaks inside fields.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000


class MissingColumnError(ValueError):
    """Raised when a requested column is missing from the CSV header."""


def _as_text(col_name: str, data_type: str) -> Column:
    string_col = col(col_name).cast("string")
    return (
        substring(string_col, 1, 1) if data_type == "boolean" else string_col
    ).alias(col_name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, each with a header.

    Nulls are written as empty fields and empty strings are quoted. Booleans are written as t and f.
    Timestamps include fractional seconds only when nonzero.
    """
    formatted_df = df.select(
        *(_as_text(name, data_type) for name, data_type in df.dtypes)
    )
    formatted_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path, **DIALECT)


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read `columns` from CSV files by header name and cast them to their declared types.

    Empty fields are read as null. A missing column or a type mismatch fails the job.
    """
    header = spark.read.csv(path, multiLine=True, **DIALECT).columns
    if missing := [name for name in columns if name not in header]:
        raise MissingColumnError(f"{path} has no column {', '.join(missing)}")
    # The CSV reader only parses true and false, so booleans are read as strings and then cast.
    read_schema = {
        name: "string" if columns.get(name, "boolean") == "boolean" else columns[name]
        for name in header
    }
    df = spark.read.csv(
        path,
        to_ddl(read_schema),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **DIALECT,
    )
    return df.select(
        *(col(name).cast(data_type) for name, data_type in columns.items())
    )
