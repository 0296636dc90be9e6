"""Stage a raw storefront export: a folder with one or more CSV files per dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    min_by,
    size,
    transform,
    when,
)

from martwright.functions.csv_records import is_complete_record, split_record, unquoted
from martwright.functions.numbers import null_to_zero
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.operators.ordered import running_total, scan
from martwright.operators.skew import salted_lookup_join
from martwright.session import map_concurrently, materialize
from martwright.sources.csv_records import assemble_records, read_lines
from martwright.sources.files import Folder
from martwright.storefront.export import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    TRANSLATION_FIELDS,
    Export,
)
from martwright.storefront.records import HEADERS

# These datasets are split into columns during staging. The others remain raw records until ingestion.
FIELDS = {
    "orders": ORDER_FIELDS,
    "customers": CUSTOMER_FIELDS,
    "category_translation": TRANSLATION_FIELDS,
}
DATASETS = {name: list(fields) for name, fields in FIELDS.items()} | {
    name: header.split(",") for name, header in HEADERS.items()
}


def _lines(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read lines from the files or folders whose names match the dataset, e.g. `shop_order_items_2018.csv`."""
    pattern = f"*{dataset.replace('_', '*')}*.csv"
    if not (
        paths := [f"{folder}/{name}" for name in Folder(spark, folder).names(pattern)]
    ):
        raise FileNotFoundError(f"{folder} has no file like {pattern}")
    return read_lines(spark, paths).withColumn("dataset", lit(dataset))


def _header() -> Column:
    return map_from_arrays(lit(list(DATASETS)), lit(list(DATASETS.values())))[
        col("dataset")
    ]


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Add a `fields` array of raw values, which is null unless the record has exactly its dataset's fields."""
    split_df = records_df.withColumn("fields", explode(array(split_record("record"))))
    return split_df.withColumn(
        "fields",
        when(is_complete_record("record", "fields", size(_header())), col("fields")),
    )


def _with_record_id(records_df: DataFrame) -> DataFrame:
    """Validate and drop the headers, and add a `record_id` that increases by file name and position in the file."""
    files_df = records_df.groupBy("dataset", "file").agg(
        *alias_columns(
            record=min_by("record", "place"),
            header_place=F.min("place"),
            places=F.max("place") + 1,
        )
    )
    files_df = materialize(files_df, "files")
    if (
        invalid_header := _with_fields(files_df)
        .filter(~transform("fields", unquoted).eqNullSafe(_header()))
        .first()
    ):
        raise ValueError(
            f"the CSV header does not conform in {invalid_header.file}: {invalid_header.record[:300]}"
        )
    offsets_df = scan(
        files_df.withColumn("all", lit(0)),
        "all",
        ["file", "dataset"],
        {"end": running_total("places")},
    )
    data_df = salted_lookup_join(
        records_df, offsets_df.drop("record"), ["file", "dataset"]
    ).filter("place > header_place")
    return data_df.select(
        (col("end") - col("places") + col("place")).alias("record_id"),
        "dataset",
        "record",
    )


def stage_csv_folder(folder: str, export: Export) -> None:
    """Stage the CSV files in `folder` as the tables of a new `export`, leaving all values as strings.

    Malformed records from every dataset are preserved verbatim in the export's records table. A missing dataset or
    an invalid header fails the job.
    """
    spark = export.spark
    records_df = _with_record_id(
        materialize(
            assemble_records(
                union_by_name(_lines(spark, folder, name) for name in DATASETS)
            ),
            "records",
        )
    )
    is_tabular = col("dataset").isin(*FIELDS)
    tabular_df = _with_fields(records_df.filter(is_tabular))

    def build_table(name: str) -> DataFrame:
        if name == "records":
            return union_by_name(
                [
                    records_df.filter(~is_tabular),
                    tabular_df.filter("fields IS NULL").drop("fields"),
                ]
            )
        fields = (col("fields")[index] for index in range(len(FIELDS[name])))
        valid_df = tabular_df.filter(col("dataset") == name).dropna(subset=["fields"])
        return valid_df.select(
            *(when(field != "", unquoted(field)) for field in fields)
        ).toDF(*FIELDS[name])

    map_concurrently(
        spark,
        [*FIELDS, "records"],
        lambda name: build_table(name).write.parquet(export.path(name)),
    )


def staging_report(export: Export) -> DataFrame:
    """Report total and malformed record counts per dataset, with field statistics for the valid records."""
    tables = zip(
        FIELDS, (export.raw_orders(), export.raw_customers(), export.raw_translations())
    )
    tabular_dfs = [
        df.select(alias_columns(dataset=name, values=array(*df.columns)))
        for name, df in tables
    ]
    parsed_df = _with_fields(export.records()).select(
        "dataset", transform("fields", unquoted).alias("values")
    )
    records_df = union_by_name([*tabular_dfs, parsed_df]).withColumn(
        "is_sound", isnotnull("values")
    )

    text = array_join("values", "")
    metrics = alias_columns(
        records=count("is_sound"),
        malformed=count_if(~col("is_sound")),
        multiline=count_if(text.rlike("[\r\n]")),
        empty_fields=null_to_zero(
            F.sum(
                array_size(
                    F.filter("values", lambda value: null_to_zero(length(value)) == 0)
                )
            )
        ),
        characters=null_to_zero(F.sum(length(text))),
    )
    return (
        union_by_name([records_df, labels(export.spark, "dataset", DATASETS)])
        .groupBy("dataset")
        .agg(*metrics)
    )
