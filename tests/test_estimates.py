"""Tests for approximate reports against exact results, and for the late delivery model on held-out orders."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from martwright.forecast.late_delivery import TRAINING_CUTOFF, late_delivery_model
from martwright.reports.delivery import approx_median_delivery
from martwright.reports.sketches import approx_distinct_customers
from martwright.sql_twins import load_sql_equivalents
from tests.comparing import rows
from tests.worlds import SyntheticDataset, make_valid_dataset

ORDER_FIGURES_SUBQUERY = f"({load_sql_equivalents()['order_figures']})"


@pytest.fixture(params=["large_marketplace", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_marketplace, tmp_path
):
    predictions = late_delivery_model(
        spark, large_marketplace, output=str(tmp_path)
    ).collect()
    on_time_scores = sorted(
        order.late_probability for order in predictions if not order.is_late
    )
    late_scores = [order.late_probability for order in predictions if order.is_late]
    auc = fmean(
        bisect_left(on_time_scores, score) + bisect_right(on_time_scores, score)
        for score in late_scores
    ) / (2 * len(on_time_scores))

    assert len(late_scores) >= 300 and auc >= 0.75
    assert fmean([*on_time_scores, *late_scores]) == pytest.approx(
        len(late_scores) / len(predictions), abs=0.03
    )
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_model_scores_order_without_history_items_or_address(spark, tmp_path):
    dataset = make_valid_dataset()
    delivery_dates = {
        "delivered_customer_at": "2018-07-09",
        "estimated_delivery_date": "2018-07-05",
    }
    dataset.version(
        "orders",
        "2018-07-09",
        "bare",
        order_status="delivered",
        purchased_at="2018-07-01",
        **delivery_dates,
    )
    (prediction,) = late_delivery_model(spark, dataset.write(tmp_path)).collect()
    assert prediction.is_late and 0 <= prediction.late_probability <= 1


def test_slow_second_seller_increases_late_probability(spark, tmp_path):
    dataset = SyntheticDataset()

    def add_delivered_order(
        order_id: str, purchased_at: datetime, delivery_days: int, *sellers: str
    ) -> None:
        delivered_at = purchased_at + timedelta(days=delivery_days)
        estimated_date = (purchased_at + timedelta(days=10)).date()
        dates = {
            "purchased_at": purchased_at,
            "delivered_customer_at": delivered_at,
            "estimated_delivery_date": estimated_date,
        }
        dataset.version(
            "orders", delivered_at, order_id, order_status="delivered", **dates
        )
        for line_number, seller in enumerate(sellers, start=1):
            dataset.version(
                "order_items", purchased_at, order_id, line_number, "kettle", seller
            )

    for i in range(30):
        add_delivered_order(f"quick {i}", datetime(2018, 1, 1), 3, "quick")
        add_delivered_order(f"slow {i}", datetime(2018, 1, 1), 20, "slow")
    add_delivered_order("alone", TRAINING_CUTOFF, 3, "quick")
    add_delivered_order("shared", TRAINING_CUTOFF, 3, "quick", "quick", "slow")
    scores = dict(
        rows(
            late_delivery_model(spark, dataset.write(tmp_path)),
            "order_id",
            "late_probability",
        )
    )
    assert scores["alone"] < 0.1 and scores["shared"] > 0.9
