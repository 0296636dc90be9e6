"""Change feeds: one Parquet table per source table, containing every version of every row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.times import timestamp_ntz_literal
from martwright.operators.versions import latest_per_key
from martwright.sources.tables import TABLES, TIME, to_ddl

EPOCH = datetime(1970, 1, 1)
LOOKBACK = timedelta(minutes=10)
SAFETY_LAG = timedelta(seconds=2)


class WatermarkError(RuntimeError):
    """Raised when a load would not advance the watermark."""


@dataclass(frozen=True)
class LoadWindow:
    """Extraction window for a load starting at `started_at`: lower < updated_at <= cutoff."""

    started_at: datetime
    lower: datetime
    cutoff: datetime

    @classmethod
    def after(
        cls,
        watermark: datetime | None,
        started_at: datetime,
        lookback: timedelta = LOOKBACK,
        safety_lag: timedelta = SAFETY_LAG,
    ) -> LoadWindow:
        """Return the next load window after `watermark`.

        Rows are timestamped before their transaction commits, so they can arrive behind the watermark.
        The lookback re-reads that interval and must exceed the longest source transaction.
        """
        if min(lookback, safety_lag) < timedelta(0):
            raise ValueError("the lookback and the safety lag cannot be negative")
        cutoff = started_at - safety_lag
        if watermark and cutoff <= watermark:
            raise WatermarkError(
                f"the cutoff {cutoff} does not advance the stored watermark {watermark}"
            )
        return cls(started_at, watermark - lookback if watermark else EPOCH, cutoff)


class Source(Protocol):
    """Interface to the order database, used by loads and reconciliation."""

    def now(self) -> datetime:
        """Return the current time from the clock used to timestamp source rows."""

    def versions(self, table_name: str, as_of: datetime | None = None) -> DataFrame:
        """Return a table's row versions, including the latest per key visible at `as_of`."""

    def extract(self, table_name: str, window: LoadWindow) -> DataFrame:
        """Return one row per key that changed within `window`."""


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def feed_schema(table_name: str) -> str:
    """Return the feed's DDL schema: the table's columns plus `committed_at`, when the version became visible."""
    return to_ddl({**TABLES[table_name].stamped_columns, "committed_at": TIME})


def commit_batch_conditions(cutoffs: Sequence[datetime]) -> list[Column]:
    """Return predicates that split a feed by commit time: one batch before each cutoff, plus the remainder."""
    upper_bounds = [
        lit(False),
        *(
            col("committed_at") < timestamp_ntz_literal(cutoff)
            for cutoff in sorted(cutoffs)
        ),
        lit(True),
    ]
    return [current & ~previous for previous, current in pairwise(upper_bounds)]


@dataclass(frozen=True)
class Feeds:
    """A source backed by a directory with one `src_<table>.parquet` change feed per table."""

    spark: SparkSession
    folder: str

    def now(self) -> datetime:
        return utc_now()

    def path(self, table_name: str) -> str:
        return f"{self.folder}/src_{table_name}.parquet"

    def versions(self, table_name: str, as_of: datetime | None = None) -> DataFrame:
        """Return all row versions, or only those committed by `as_of`. Rows are not deduplicated."""
        feed_df = self.spark.read.schema(feed_schema(table_name)).parquet(
            self.path(table_name)
        )
        return (
            feed_df.filter(col("committed_at") <= timestamp_ntz_literal(as_of))
            if as_of
            else feed_df
        )

    def current(self, table_name: str) -> DataFrame:
        """Return the latest version per key by `updated_at`, regardless of commit order."""
        return latest_per_key(
            self.versions(table_name), TABLES[table_name].key, "updated_at"
        )

    def extract(self, table_name: str, window: LoadWindow) -> DataFrame:
        # Only the lower bound can be pushed down to the scan: a version after the cutoff still supersedes older ones.
        recent_df = self.versions(table_name, window.started_at).filter(
            col("updated_at") > timestamp_ntz_literal(window.lower)
        )
        return latest_per_key(recent_df, TABLES[table_name].key, "updated_at").filter(
            col("updated_at") <= timestamp_ntz_literal(window.cutoff)
        )
