"""End-to-end tests from a CSV folder to reconciled marts, using synthetic files with one deliberately truncated record."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from itertools import islice
from pathlib import Path
from random import Random

import pytest

from martwright.cli import main
from martwright.operators.skew import HOT_KEY_ROWS_SETTING
from martwright.replays.proof import refresh_in_steps, refresh_times
from martwright.reports.sales import revenue_by_customer_state, top_categories
from martwright.sources.csv_records import assemble_records, read_lines
from martwright.sources.feeds import Feeds
from martwright.storefront.changes import storefront_star_schema
from martwright.storefront.conform import csv_conform_reviews
from martwright.storefront.csv_folder import FIELDS, stage_csv_folder
from martwright.storefront.export import Export
from martwright.storefront.records import HEADERS, load_dataset, rejected
from tests.comparing import rows
from tests.worlds import at

RECORDS = {
    "orders": [
        "o1,c1,delivered,2018-03-05 09:00:00,2018-03-05 09:30:00,2018-03-07 16:00:00,2018-04-19 11:00:00,",
        "o2,c2,canceled,2018-03-06 14:00:00,2018-04-06 15:00:00,,,2018-03-30 00:00:00",
        '"o3",c3,shipped,2018-04-10 08:00:00,2018-04-10 12:00:00,2018-04-10 10:00:00,,2018-04-30 00:00:00',
    ],
    "customers": [
        'c1,ana,4100,"vila, alta",SP',
        "c2,bo,77000,porto,MG",
        "c3,ana,20000,praia,RJ",
    ],
    "category_translation": ["cozinha,kitchen"],
    "order_items": [
        "o1,1,kettle,shop,,5.00,1.00",
        "o2,1,kettle,shop,,7.00,1.00",
        "o3,1,kettle,shop,,20.5,2",
    ],
    "order_payments": [
        "o1,1,boleto,1,6.00",
        "o2,1,voucher,1,8.00",
        "o3,1,credit_card,3,22.50",
    ],
    "order_reviews": [
        'r1,o1,4,," so ""so"",\nback\\ é😀 ",2018-04-20 00:00:00,2018-04-22 10:00:00'
    ],
    "products": ["kettle,cozinha,6,40,1,900,20,20,20"],
    "sellers": ["shop,123,vila,SP", "shop,999,elsewhere,RJ", "cut,1"],
}


def write_csv_files(folder: Path, **headers: str) -> str:
    """Write one CSV file per dataset, using its default header unless overridden."""
    headers = (
        HEADERS | {name: ",".join(fields) for name, fields in FIELDS.items()} | headers
    )
    for name, records in RECORDS.items():
        (folder / f"shop_{name}_2018.csv").write_bytes(
            "\n".join([headers[name], *records, ""]).encode()
        )
    return str(folder)


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> Export:
    csv_dir = write_csv_files(tmp_path_factory.mktemp("csv"))
    export_dir = str(tmp_path_factory.mktemp("export"))
    assert main(["stage", "--csv", csv_dir, "--export", export_dir]) == 0
    return Export(spark, export_dir)


@pytest.fixture(scope="module")
def feeds(spark, export, tmp_path_factory) -> Feeds:
    output_dir = str(tmp_path_factory.mktemp("feeds"))
    assert main(["feeds", "--export", export.folder, "--output", output_dir]) == 0
    return Feeds(spark, output_dir)


def test_staging_preserves_free_text(spark, export):
    comments = rows(
        csv_conform_reviews(spark, export.folder), "comment_title", "comment_message"
    )
    assert comments == [(None, ' so "so",\nback\\ é😀 ')]


def test_deduplication_keeps_first_record_and_truncated_record_is_rejected_verbatim(
    export,
):
    assert rows(
        load_dataset(export.records(), "sellers"), "zip_code_prefix", "repeats"
    ) == [("00123", 1)]
    assert rows(rejected(export.records()), "dataset", "record") == [
        ("sellers", "cut,1")
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_input_splits(
    spark, configure, tmp_path, line_end
):
    configure("spark.sql.files.maxPartitionBytes", 150)
    configure(HOT_KEY_ROWS_SETTING, 10)
    rng = Random(3)
    fields = [
        "",
        "plain",
        'stray"quote',
        '"a\nb"',
        '"\n"',
        '",\r\n,""\n\n"',
        '"""\n"""',
        '"\r"',
        '"é\\"',
        '"x\n,"',
    ]
    records = [",".join(rng.choices(fields, k=rng.randint(2, 4))) for _ in range(100)]
    (tmp_path / "one.csv").write_bytes(line_end.join(records).encode())
    lines_df = read_lines(spark, [str(tmp_path)])
    assert lines_df.select("split").distinct().count() > 5
    assert rows(assemble_records(lines_df), "place", "record") == list(
        enumerate(records)
    )


def test_staging_rejects_reordered_header(spark, tmp_path):
    csv_dir = write_csv_files(
        tmp_path, sellers="seller_id,seller_city,seller_zip_code_prefix,seller_state"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        stage_csv_folder(csv_dir, Export(spark, str(tmp_path / "export")))


def test_staging_raises_on_missing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders"):
        stage_csv_folder(str(tmp_path), Export(spark, str(tmp_path / "export")))


def test_refresh_schedule_covers_last_change(feeds):
    assert refresh_times(feeds) == [at("2018-04-04 09:00"), at("2018-05-04 09:00")]
    # A refresh at the exact timestamp of the last change would miss it, so a second one is needed.
    assert (
        len(refresh_times(feeds, at("2018-04-22 10:00") - at("2018-03-05 09:00"))) == 2
    )
    with pytest.raises(ValueError, match="positive"):
        refresh_times(feeds, timedelta(0))


def test_replay_resumes_after_interruption_and_passes_all_checks(
    spark, warehouse, feeds
):
    (first_result,) = islice(refresh_in_steps(warehouse, feeds), 1)
    assert first_result.status == "ok"
    assert rows(
        revenue_by_customer_state(spark, warehouse.root), "state", "revenue"
    ) == [("MG", 8), ("SP", 6)]

    assert main(["replay", "--feeds", feeds.folder, "--warehouse", warehouse.root]) == 0
    revenue_by_state = rows(
        revenue_by_customer_state(spark, warehouse.root), "state", "revenue"
    )
    assert revenue_by_state == [("RJ", Decimal("22.50")), ("SP", 6)]
    assert rows(top_categories(spark, warehouse.root)) == [
        (1, "kitchen", Decimal("28.50"))
    ]
