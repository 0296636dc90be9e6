"""DataFrame plumbing that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.session import configured, job_scratch, new_scratch_path

WHITESPACE = r"\x20\x09-\x0D"

# Every step ends in a written table, after which its shuffle files are of no more use.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "3m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in small batches, unless the session has a size of its own.

    Each batch is held several times over outside the heap, where Spark's memory management does not see it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> Column:
    """Tells documents apart even where ids are null or repeated. Rows with the same id and text share it."""
    return concat_ws(":", "doc_id", xxhash64(text_or_empty()))


def stepwise(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an operator of several steps: store its result in shared scratch space, and remove the steps' tables."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        limit_arrow_batch_size(spark)
        folder = new_scratch_path(spark, operator.__name__.strip("_"))
        with job_scratch(spark), configured(spark, SHUFFLE_CLEANUP_SETTINGS):
            result = operator(rows, *args, **options)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run


def pack_row_struct(rows: DataFrame, **working: Column) -> DataFrame:
    """The `working` columns, and the caller's own inside the struct `row`, where no name can clash with them."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working.items()),
    )


def unpack_row_struct(rows: DataFrame, *added: str) -> DataFrame:
    """The caller's columns, then the `added` ones, which replace any of the same name."""
    flat = rows.select("row.*", *added)
    names = {f"_{place}": name for place, name in enumerate(flat.columns)}
    replaced = [
        place
        for place, name in list(names.items())[: len(names) - len(added)]
        if name.lower() in added
    ]
    return flat.toDF(*names).select(
        *(col(place).alias(names[place]) for place in names if place not in replaced)
    )


def bounded_sample(rows: DataFrame, size: int, draw: Column) -> DataFrame:
    """At most `size` rows: those with the smallest 64-bit hash `draw`. Few more than that ever leave their tasks."""
    share = (2 * size + 100) / max(rows.count(), 1)
    return rows.where(uniform(draw) < share).orderBy(draw).limit(size)


def uniform(draw: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1, in the same order."""
    return draw / 2.0**64 + 0.5
