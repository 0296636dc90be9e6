"""Tests for incremental mart maintenance."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random

import pytest

from martwright.models.inputs import FeedInputs
from martwright.models.star import MART_SOURCES, MARTS, DerivedStar
from martwright.operators.frames import labels
from martwright.sources.feeds import Feeds
from tests.comparing import rows
from tests.worlds import at, make_valid_dataset

CUTOFFS = [at("2017-02-01")]
SOURCES = MART_SOURCES["fct_orders"]


@pytest.fixture
def feeds(spark, tmp_path) -> Feeds:
    """Return feeds with two changes after the cutoff.

    An earlier order by ana is backfilled after its item has arrived, and o4 is reassigned from cy to di.
    """
    dataset = make_valid_dataset()
    dataset.version(
        "order_items",
        "2017-01-15",
        "o0",
        1,
        "kettle",
        "shop",
        price="7.00",
        freight_value="1.00",
    )
    dataset.version(
        "orders", "2017-03-01", "o0", "for o0", "ana", "approved", "2016-12-24"
    )
    dataset.sale("o4", "cy", "2017-01-04")
    dataset.sale("o5", "cy", "2017-01-05")
    dataset.version(
        "orders", "2017-03-02", "o4", "for o4", "di", "shipped", "2017-01-04"
    )
    return Feeds(spark, dataset.write(tmp_path / "feeds"))


@pytest.mark.parametrize("mart", MARTS)
def test_declared_mart_sources_match_tables_read(feeds, mart):
    input_files = DerivedStar(FeedInputs(feeds))[mart].inputFiles()
    assert {Path(file).stem.removeprefix("src_") for file in input_files} == set(
        MART_SOURCES[mart]
    )
