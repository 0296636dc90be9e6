"""The warehouse's audit trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, map_values, size

from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.ordered import row_number, scan
from martwright.plans import load
from martwright.quality import reconcile
from martwright.sources.warehouse import Warehouse


def read_job_history(warehouse: Warehouse) -> DataFrame:
    """Return all completed loads and reconciliations, numbered in completion order. Only the logs are read.

    Loads report `extracted` and `applied` key counts summed across all tables; reconciliations report `failed_checks`.
    """

    def sum_table_counts(column: str) -> Column:
        return aggregate(
            map_values(column), lit(0).cast("long"), lambda acc, x: acc + x
        ).alias(column)

    loads = warehouse.log("load", load.LOG_SCHEMA).select(
        *alias_columns(kind="load", watermark=col("watermark_to")),
        "finished_at",
        *map(sum_table_counts, ("extracted", "applied")),
    )
    failed_count = size(F.filter("checks", lambda check: ~check["ok"]))
    reconciliations = warehouse.log("reconciliation", reconcile.LOG_SCHEMA).select(
        "watermark",
        *alias_columns(
            kind="reconcile",
            finished_at=col("run_at"),
            failed_checks=failed_count,
            ok=col("report_ok"),
        ),
    )
    jobs = union_by_name([loads, reconciliations])
    sort_columns = ["finished_at", "watermark", "kind"]
    numbered_jobs = scan(
        jobs.withColumn("_all", lit(0)), "_all", sort_columns, {"_no": row_number()}
    )
    return numbered_jobs.select(col("_no").cast("int").alias("entry_no"), *jobs.columns)
