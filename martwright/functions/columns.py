"""Helpers for accepting either a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col
