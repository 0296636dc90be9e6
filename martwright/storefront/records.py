"""Parse the export's CSV records into typed tables that use the warehouse's column names."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from martwright.functions.csv_records import (
    field_value,
    is_complete_record,
    split_record,
)
from martwright.functions.numbers import null_to_zero, total
from martwright.functions.text import parse_or_null, zero_pad
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.session import map_concurrently, materialize
from martwright.sources.tables import TABLES
from martwright.sources.warehouse import Commit, Run, Warehouse
from martwright.storefront.export import ZIP_WIDTH, Export

# The CSV header of each dataset, misspellings included. Field order matches the source table's column order.
HEADERS = {
    "order_items": "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value",
    "order_payments": "order_id,payment_sequential,payment_type,payment_installments,payment_value",
    "order_reviews": (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp"
    ),
    "products": (
        "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
        "product_weight_g,product_length_cm,product_height_cm,product_width_cm"
    ),
    "sellers": "seller_id,seller_zip_code_prefix,seller_city,seller_state",
}
AMOUNTS = {"order_items": "price", "order_payments": "payment_value"}
REJECTED = "rejected"


def stored_table_name(dataset: str) -> str:
    return f"storefront_{dataset}"


def column_types(dataset: str) -> dict[str, str]:
    """Return the source table's column types, mapping all integer types to `int`, the only one the export uses."""
    return {
        name: "int" if data_type.endswith("int") else data_type
        for name, data_type in TABLES[dataset].columns.items()
    }


def parse_records(records: DataFrame, datasets: Collection[str] = HEADERS) -> DataFrame:
    """Drop header rows, split the datasets' records into `fields`, and flag valid records as `accepted`."""

    def is_valid_record(dataset: str) -> Column:
        types = column_types(dataset)
        key_checks = (
            parse_or_null(_field_text(dataset, name), types[name]).isNotNull()
            for name in TABLES[dataset].key
        )
        return when(
            col("dataset") == dataset,
            reduce(
                and_, key_checks, is_complete_record("record", "fields", len(types))
            ),
        )

    header = coalesce(
        *(when(col("dataset") == dataset, HEADERS[dataset]) for dataset in datasets)
    )
    data_records = records.filter(
        col("dataset").isin(*datasets) & (col("record") != header)
    )
    # Wrap the split in a generator so that Spark evaluates it once per record instead of once in every filter.
    split_df = data_records.withColumn("fields", explode(array(split_record("record"))))
    return split_df.withColumn("accepted", coalesce(*map(is_valid_record, datasets)))


def _field_text(dataset: str, name: str) -> Column:
    return field_value(get("fields", list(TABLES[dataset].columns).index(name)))


def _deduplicate_by_key(parsed_df: DataFrame, dataset: str) -> DataFrame:
    types = column_types(dataset)
    key = TABLES[dataset].key
    accepted_df = parsed_df.filter((col("dataset") == dataset) & col("accepted"))
    raw_df = accepted_df.select(
        "record_id", *(_field_text(dataset, name).alias(name) for name in types)
    )
    typed_columns = {
        name: parse_or_null(name, data_type) for name, data_type in types.items()
    }
    parse_failures = [
        (isnotnull(name) & typed_columns[name].isNull()).cast("int")
        for name in types
        if types[name] != "string"
    ]
    if "zip_code_prefix" in typed_columns:
        typed_columns["zip_code_prefix"] = zero_pad("zip_code_prefix", ZIP_WIDTH)
    typed_df = raw_df.select(
        *alias_columns(**typed_columns),
        "record_id",
        reduce(add, parse_failures, lit(0)).alias("unreadable"),
    )
    first_record = min_by(struct(*typed_df.drop(*key).columns), "record_id")
    return (
        typed_df.groupBy(*key)
        .agg(*alias_columns(first=first_record, repeats=count("*") - 1))
        .select(*key, "first.*", "repeats")
    )


def _select_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("NOT accepted").select("record_id", "dataset", "record")


def load_dataset(records: DataFrame, dataset: str) -> DataFrame:
    """Return the first accepted record per key, typed, with `record_id` and counts of `unreadable` fields and `repeats`."""
    return _deduplicate_by_key(parse_records(records, [dataset]), dataset)


def rejected(records: DataFrame) -> DataFrame:
    """Return the records that are malformed, have the wrong number of fields, or lack a parseable key."""
    return _select_rejected(parse_records(records))


def ingest(run: Run, records: DataFrame) -> None:
    """Write one typed table per dataset and a table of rejected records in a single commit.

    The records are scanned and split once, then partitioned by `dataset` and `accepted` so each table reads only its partitions.
    """
    pruned_df = parse_records(records).withColumn(
        "record", when(~col("accepted"), col("record"))
    )
    parsed_df = materialize(pruned_df, "parsed", partition_by=["dataset", "accepted"])

    def write_table(dataset: str) -> int:
        if dataset == REJECTED:
            return run.replace(
                stored_table_name(REJECTED), _select_rejected(parsed_df), ["record_id"]
            )
        return run.replace(
            stored_table_name(dataset),
            _deduplicate_by_key(parsed_df, dataset),
            TABLES[dataset].key,
        )

    map_concurrently(run.spark, [REJECTED, *HEADERS], write_table)
    run.commit()


def ingest_report(commit: Commit) -> DataFrame:
    """Compute each dataset's ingestion metrics from the stored tables."""

    def read_row_metrics(dataset: str) -> DataFrame:
        amount = col(AMOUNTS[dataset]) if dataset in AMOUNTS else None
        loaded_df = commit.read(stored_table_name(dataset))
        return loaded_df.select(
            "repeats",
            "unreadable",
            *alias_columns(dataset=dataset, loaded=1, amount=amount),
        )

    rejected_df = commit.read(stored_table_name(REJECTED)).select(
        "dataset", lit(1).alias("rejected")
    )
    counts = {
        name: null_to_zero(F.sum(name))
        for name in ("rejected", "repeats", "loaded", "unreadable")
    }
    aggregations = alias_columns(
        records=counts["rejected"] + counts["repeats"] + counts["loaded"],
        **counts,
        amount=when(col("dataset").isin(*AMOUNTS), total("amount")),
    )
    row_metrics = union_by_name(
        [
            *map(read_row_metrics, HEADERS),
            rejected_df,
            labels(commit.spark, "dataset", HEADERS),
        ]
    )
    return row_metrics.groupBy("dataset").agg(*aggregations)


def csv_ingest(
    spark: SparkSession, export_dir: str, root: str | None = None
) -> DataFrame:
    """Load the export's five CSV datasets into the warehouse at `root` and return the ingestion report."""
    warehouse = Warehouse(spark, root)
    with warehouse.run() as run:
        ingest(run, Export(spark, export_dir).records())
    return ingest_report(warehouse.latest())
