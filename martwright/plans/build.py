"""Full and incremental builds of the star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from martwright.models.inputs import FeedInputs, RawInputs
from martwright.models.rules import calendar_range
from martwright.models.star import (
    FACT_DATE_KEYS,
    MART_KEYS,
    MART_SOURCES,
    MARTS,
    Star,
    StoredStar,
    derive_mart,
    compute_mart_totals,
    open_star,
    published_table_name,
)
from martwright.plans.increments import LOOKUP_COLUMNS, Increment
from martwright.session import map_concurrently
from martwright.sources.buckets import BucketLayout
from martwright.sources.feeds import Feeds
from martwright.sources.warehouse import Run, Warehouse


def _write_marts(
    run: Run, marts: Iterable[str], write_mart: Callable[[str, Star], None]
) -> Star:
    """Write the marts concurrently and commit them together.

    Each mart is written on first access, so a model waits only for its own dependencies.
    """

    def write_and_read(mart: str) -> DataFrame:
        write_mart(mart, star)
        return run.read(mart)

    star = StoredStar(write_and_read)
    map_concurrently(run.spark, marts, star.__getitem__)
    run.commit()
    return star


def _progress_key(mart: str) -> str:
    return f"sources_of_{mart}"


def replace_mart(run: Run, mart: str, df: DataFrame) -> None:
    """Overwrite a mart and reset its incremental merge state.

    Fact tables are sorted by date within each file. This needs no shuffle and lets queries on a
    date range skip other pages using their statistics.
    """
    layout = BucketLayout(
        LOOKUP_COLUMNS.get(mart, ()),
        [FACT_DATE_KEYS[mart]] if mart in FACT_DATE_KEYS else (),
    )
    run.replace(
        mart,
        df.sortWithinPartitions(FACT_DATE_KEYS[mart]) if mart in FACT_DATE_KEYS else df,
        MART_KEYS[mart],
        layout,
    )
    run.state.pop(_progress_key(mart), None)


def build_marts(run: Run, feeds: Feeds, marts: Iterable[str] = MARTS) -> Star:
    """Build marts directly from the change feeds, overwriting their existing contents."""
    inputs = FeedInputs(feeds, many_models=True)
    return _write_marts(
        run,
        marts,
        lambda mart, star: replace_mart(run, mart, derive_mart(mart, inputs, star)),
    )


def update_marts(run: Run, marts: Iterable[str] = MARTS, full: bool = False) -> Star:
    """Update marts from the raw tables: upsert affected rows into facts and dimensions, and rebuild the aggregates.

    Each mart is committed with the raw table versions it was built from. Marts with unchanged
    sources are skipped, any number of loads may run between updates, and an interrupted update
    can be rerun safely. Pass `full=True` after changing a model's code.
    """
    inputs = RawInputs(run)

    def update_mart(mart: str, star: Star) -> None:
        processed_versions = None if full else run.state.get(_progress_key(mart))
        current_versions = {
            table: run.version(table)
            for table in map(inputs.stored_as, MART_SOURCES[mart])
        }
        if mart == "dim_date":
            current_versions["years"] = [day.year for day in calendar_range(run.spark)]
        if processed_versions == current_versions:
            return
        if (
            processed_versions
            and (changes := Increment(run, inputs, star, processed_versions).rows(mart))
            is not None
        ):
            run.merge(mart, changes, MART_KEYS[mart])
            run.list_replaced(mart)
        else:
            replace_mart(run, mart, derive_mart(mart, inputs, star))
        run.state[_progress_key(mart)] = current_versions

    return _write_marts(run, marts, update_mart)


def publish(run: Run) -> None:
    """Atomically publish the current version of all ten marts. Published marts can be read without a shuffle."""
    map_concurrently(run.spark, MARTS, run.settle)
    for mart in MARTS:
        run.alias(mart, published_table_name(mart))
    run.commit()


def build_star_schema(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh: build and publish all ten marts in the warehouse at `root`, and return their totals."""
    warehouse = Warehouse(spark, root)
    with warehouse.run() as run:
        build_marts(run, Feeds(spark, folder))
        publish(run)
    return compute_mart_totals(open_star(spark, warehouse.root))
