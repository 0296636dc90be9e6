"""Tests for CSV exports and source data sampling."""

from __future__ import annotations

import csv

import pytest

from martwright.models.star import StoredStar
from martwright.operators.frames import literal_rows
from martwright.plans.export import export_marts, import_mart
from martwright.plans.sample import write_sample
from martwright.quality.audits import orphan_rows
from martwright.sources.csv_files import MissingColumnError, read_csv, write_csv
from martwright.sources.feeds import Feeds
from martwright.sources.tables import MONEY, CUSTOMER_UNIQUE_ID, TABLES, TIME
from tests.comparing import rows
from tests.worlds import EDGE_CASE_STRINGS, read_table

COLUMN_TYPES = {
    "note": "string",
    "flag": "boolean",
    "day": "date",
    "time": TIME,
    "price": MONEY,
}


def test_write_csv_formats_values_for_reporting_tools(spark, tmp_path):
    values = [
        ("", True, "2018-01-02", "2018-01-02T03:04:05", "1.5"),
        (None, False, None, "2018-01-02T03:04:05.25", None),
    ]
    write_csv(literal_rows(spark, COLUMN_TYPES, values), str(tmp_path / "out"))
    (csv_path,) = tmp_path.glob("out/*.csv")
    assert csv_path.read_text().splitlines() == [
        "note,flag,day,time,price",
        '"",t,2018-01-02,2018-01-02 03:04:05,1.50',
        ",f,,2018-01-02 03:04:05.25,",
    ]


def test_edge_case_strings_round_trip_with_spark_and_stdlib_readers(spark, tmp_path):
    notes = [text for text in [*EDGE_CASE_STRINGS, "007", '"', '""', "a\rb"] if text]
    df = literal_rows(
        spark,
        COLUMN_TYPES,
        [(note, None, "1500-02-03", "2017-10-15T00:30:00", "-0.01") for note in notes],
    )
    write_csv(df, str(tmp_path / "out"))
    assert rows(read_csv(spark, str(tmp_path / "out"), COLUMN_TYPES)) == rows(df)
    (csv_path,) = tmp_path.glob("out/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as text:
        assert [record["note"] for record in csv.DictReader(text, strict=True)] == notes


def test_read_csv_resolves_columns_by_name_and_reads_empty_strings_as_null(
    spark, tmp_path
):
    (tmp_path / "part.csv").write_text('extra,flag,note\n1,t,""\n')
    assert rows(
        read_csv(spark, str(tmp_path), {"note": "string", "flag": "boolean"})
    ) == [(None, True)]
    with pytest.raises(MissingColumnError, match="price"):
        read_csv(spark, str(tmp_path), {"price": MONEY})


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    def export(**row_counts: int) -> None:
        star = StoredStar(lambda mart: spark.range(row_counts[mart]))
        export_marts(spark, star, str(tmp_path), ["dim_date", "dim_seller"])

    export(dim_date=3, dim_seller=3)
    export(dim_date=2, dim_seller=2)
    with pytest.raises(KeyError):
        export(dim_date=1)
    assert rows(import_mart(spark, str(tmp_path), "dim_date", {"id": "int"})) == [
        (0,),
        (1,),
    ]
    assert rows(spark.read.csv(f"{tmp_path}/dim_seller", header=True)) == [
        ("0",),
        ("1",),
    ]
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "dim_date",
        "dim_seller",
        "_export.json",
        "_superseded",
    }


def test_export_refuses_to_overwrite_unmanaged_directories_or_change_audience(
    spark, tmp_path
):
    star = StoredStar(lambda mart: spark.range(1))
    unmanaged_file = tmp_path / "dim_seller" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("somebody else's")
    export_marts(spark, star, str(tmp_path), ["dim_date"])
    with pytest.raises(FileExistsError, match="dim_seller"):
        export_marts(spark, star, str(tmp_path), ["dim_date", "dim_seller"])
    with pytest.raises(PermissionError):
        export_marts(spark, star, str(tmp_path), ["dim_date"], audience="sp")
    assert unmanaged_file.read_text() == "somebody else's"


def test_sample_includes_all_relocated_customers_and_adds_no_orphan_rows(
    spark, marketplace, tmp_path
):
    sample = Feeds(spark, str(tmp_path / "sample"))
    row_counts = write_sample(Feeds(spark, marketplace), sample, others=25)
    assert row_counts == {name: sample.versions(name).count() for name in TABLES}

    zip_codes_by_customer = {}
    for version in read_table(marketplace, "src_customers"):
        zip_codes_by_customer.setdefault(version[CUSTOMER_UNIQUE_ID], set()).add(
            version["zip_code_prefix"]
        )
    relocated_ids = {
        unique_id
        for unique_id, zip_codes in zip_codes_by_customer.items()
        if len(zip_codes - {None}) > 1
    }
    sampled_ids = {
        unique_id
        for (unique_id,) in rows(sample.versions("customers"), CUSTOMER_UNIQUE_ID)
    }
    assert relocated_ids < sampled_ids and len(sampled_ids - relocated_ids) == 25

    def collect_orphans(source_dir: str) -> set[tuple]:
        return set(rows(orphan_rows(spark, source_dir).drop("child_rows")))

    assert collect_orphans(sample.folder) <= collect_orphans(marketplace)
