from __future__ import annotations

import os
import signal
import subprocess
import sys
from pathlib import Path

import pytest
from martwright.sources.feeds import Feeds, LoadWindow, WatermarkError
from tests.comparing import rows
from tests.worlds import at, make_valid_dataset


@pytest.fixture
def feeds(spark, tmp_path) -> Feeds:
    """Return feeds where order o1 ships five minutes before February, in a transaction that commits in February."""
    dataset = make_valid_dataset()
    dataset.version(
        "orders",
        "2017-01-31 23:55",
        "o1",
        order_status="shipped",
        committed_at="2017-02-01 00:01",
    )
    dataset.sale("o3", "ana", "2017-02-28 12:00")
    return Feeds(spark, dataset.write(tmp_path / "feeds"))


def test_load_window_applies_watermark_lookback_and_cutoff_lag():
    window = LoadWindow.after(at("2018-01-01 12:00"), at("2018-01-01 13:00"))
    assert (window.lower, window.cutoff) == (
        at("2018-01-01 11:50"),
        at("2018-01-01 12:59:58"),
    )


def test_load_window_must_advance_watermark():
    with pytest.raises(WatermarkError):
        LoadWindow.after(at("2018-01-01 12:00"), at("2018-01-01 12:00:02"))
