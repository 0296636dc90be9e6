from __future__ import annotations

import shlex
from decimal import Decimal

import pytest

from martwright.cli import JOBS, build_parser, main
from martwright.cli.options import build_source
from martwright.models.star import MARTS, published_table_name
from martwright.reports.catalog import DASHBOARDS
from martwright.streaming.orders import CURRENT_ORDERS
from tests.comparing import rows
from tests.worlds import make_valid_dataset, write_table


@pytest.fixture
def job(warehouse):
    """Provide a function that runs a CLI job against the test warehouse and returns its exit code."""
    return lambda command: main([*shlex.split(command), "--warehouse", warehouse.root])


@pytest.mark.parametrize("name", [job.name for job in JOBS])
def test_help_prints_usage_for_every_job(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert capsys.readouterr().out.startswith(f"usage: martwright {name}")


def test_jdbc_options_merge_spark_conf_with_cli_overrides(spark, configure):
    # Fake credentials for a database that does not exist.
    configure("spark.martwright.jdbc.password", "not a secret")
    configure("spark.martwright.jdbc.user", "nobody")
    args = build_parser().parse_args(
        "load --warehouse w --source jdbc:none:shop --jdbc-option user=loader".split()
    )
    assert build_source(spark, args).options == {
        "password": "not a secret",
        "user": "loader",
    }


def test_individual_jobs_succeed_despite_warnings(spark, job, tmp_path):
    dataset = make_valid_dataset()
    dataset.sale("undated", "ana", "2017-01-30", "4.50", order_status="delivered")
    feeds_dir = dataset.write(tmp_path / "feeds")
    commands = [
        f"load --source {feeds_dir} --at 2017-02-01 --lookback 5 --safety-lag 1",
        "snapshot",
        "model",
        "test",
        "publish",
        f"reconcile --source {feeds_dir}",
        "status",
        "history",
        "freshness",
        f"export --output {tmp_path}/csv",
        f"measure revenue --by dim_customer.city --where dim_date.year=2016,2017 --output {tmp_path}/answer",
        f"report payments top_sellers --output {tmp_path}/reports",
    ]
    assert [job(command) for command in commands] == [0] * len(commands)

    assert {entry.name for entry in (tmp_path / "csv").iterdir()} == {
        *MARTS,
        "_export.json",
    }
    assert rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("Vila Nova", Decimal("40.00"))
    ]
    expected_reports = {
        "top_sellers",
        *(report.__name__ for report in DASHBOARDS["payments"]),
    }
    assert {
        report_dir.name for report_dir in (tmp_path / "reports").iterdir()
    } == expected_reports
    assert rows(spark.read.parquet(f"{tmp_path}/reports/payment_mix")) == [
        ("boleto", 3, Decimal("40.00"))
    ]


def test_data_test_and_reconciliation_failures_return_exit_code_one(
    job, tmp_path, caplog
):
    dataset = make_valid_dataset()
    dataset.version(
        "order_items",
        "2017-01-28",
        "unknown",
        1,
        "kettle",
        "shop",
        price="1.00",
        freight_value="0.00",
    )
    feeds_dir = dataset.write(tmp_path / "feeds")

    assert job(f"refresh --source {feeds_dir} --at 2017-02-01") == 1
    assert "stg_order_items relationships order_id" in caplog.text
    assert (job("test --suite staging"), job("test --suite marts")) == (1, 0)
    assert (
        job(f"reconcile --source {feeds_dir}"),
        job(f"reconcile --source {feeds_dir} --raw-only"),
    ) == (1, 0)


def test_sql_applies_seller_row_level_security_by_role_or_user(spark, job, tmp_path):
    dataset = make_valid_dataset()
    # Grant a fake user access to the state where the only seller is located.
    dataset.add("user_region", "Lead@x.invalid", "sp")
    feeds_dir = dataset.write(tmp_path / "feeds")
    assert (job(f"model --feeds {feeds_dir}"), job("publish")) == (0, 0)

    query = "SELECT count(*) AS items, (SELECT count(*) FROM fct_orders) AS orders FROM fct_order_items"
    expected = {
        "": 2,
        "--role SP": 2,
        "--role RJ": 0,
        "--user lead@X.invalid": 2,
        "--user other@x.invalid": 0,
    }
    for index, (identity_args, item_count) in enumerate(expected.items()):
        assert (
            job(
                f"sql '{query}' {identity_args} --grants {feeds_dir} --output {tmp_path}/{index}"
            )
            == 0
        )
        assert rows(spark.read.parquet(f"{tmp_path}/{index}")) == [(item_count, 2)]


def test_compaction_preserves_rows_and_does_not_publish(
    warehouse, job, tmp_path, capsys
):
    feeds_dir = make_valid_dataset().write(tmp_path / "feeds")
    commands = [
        f"refresh --source {feeds_dir} --at 2017-01-15",
        f"load --source {feeds_dir} --at 2017-02-01",
        "model",
    ]
    assert [job(command) for command in commands] == [0, 0, 0]
    before = warehouse.latest()

    assert job("compact") == 0
    after = warehouse.latest()
    assert all(len(table["parts"]) == 1 for table in after.tables.values())
    assert rows(after.read("fct_orders")) == rows(before.read("fct_orders"))
    assert rows(after.read(published_table_name("fct_orders")), "order_id") == [("o1",)]
    assert (
        f"{warehouse.root}/{before.tables['raw_orders']['parts'][0]['folder']}"
        in capsys.readouterr().out
    )


def test_stream_job_processes_available_files(warehouse, tmp_path):
    input_path = tmp_path / "feeds" / "src_orders.parquet" / "monday.parquet"
    write_table(input_path, "src_orders", make_valid_dataset().tables["src_orders"])
    assert (
        main(
            [
                "stream",
                "orders",
                "--feeds",
                f"{tmp_path}/feeds",
                "--output",
                warehouse.root,
            ]
        )
        == 0
    )
    assert rows(warehouse.read(CURRENT_ORDERS), "order_id") == [("o1",), ("o2",)]
