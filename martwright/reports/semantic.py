"""Semantic layer for evaluating report measures with arbitrary groupings, filters and roles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from martwright.functions.numbers import safe_divide, sum_or_null
from martwright.models.star import MARTS, Star, open_stored_star
from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.ranking import with_rank
from martwright.operators.skew import lookup_join
from martwright.reports import measures
from martwright.reports.access import RegionalStar
from martwright.reports.relationships import (
    COHORTS,
    DAYS,
    ITEMS,
    ITEMS_OF_ORDERS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    REVIEWS_BY_DAY_SENT,
    SELLER_MONTHS,
    Filter,
    Selection,
    Entity,
    field_name,
)
from martwright.reports.trends import ACCUMULATED, revenue_series, with_growth
from martwright.session import map_concurrently, materialize
from martwright.sources.tables import CUSTOMER_UNIQUE_ID

# Measures computed as a single aggregate expression over one entity.
AGGREGATES: dict[str, tuple[Entity, Callable[[], Column]]] = {
    "revenue": (ORDERS, measures.revenue),
    "orders": (ORDERS, measures.orders),
    "average_order_value": (ORDERS, measures.average_order_value),
    "freight_share": (ORDERS, measures.freight_share),
    "customers": (ORDERS, measures.customers),
    "new_customers": (ORDERS, measures.new_customers),
    "delivered_orders": (ORDERS, measures.delivered_orders),
    "late_orders": (ORDERS, measures.late_orders),
    "on_time_rate": (ORDERS, measures.on_time_rate),
    "avg_delivery_days": (ORDERS, measures.avg_delivery_days),
    "avg_days_late": (ORDERS, measures.avg_days_late),
    "items_sold": (ITEMS, measures.items_sold),
    "item_revenue": (ITEMS_OF_ORDERS, measures.item_revenue),
    "avg_score": (REVIEWS, measures.avg_score),
    "avg_score_late": (REVIEWS, measures.avg_score_late),
    "avg_score_on_time": (REVIEWS, measures.avg_score_on_time),
    "response_rate": (REVIEWS, measures.response_rate),
    "reviews_sent": (REVIEWS_BY_DAY_SENT, measures.reviews),
    "payment_value": (PAYMENTS, measures.payment_value),
    "voucher_share": (PAYMENTS, measures.voucher_share),
    "avg_card_installments": (PAYMENTS, measures.avg_card_installments),
    "seller_revenue": (SELLER_MONTHS, measures.seller_revenue),
    "seller_late_rate": (SELLER_MONTHS, measures.seller_late_rate),
    "retention": (COHORTS, measures.retention),
}

MONTHLY_FIELDS = {
    f"dim_date.{name}"
    for name in ("year", "quarter", "month", "month_name", "year_month", "month_start")
}
SELLER_FIELDS = {
    f"mart_seller_monthly.{name}"
    for name in ("seller_id", "seller_state", "seller_city")
}


def _without_date_fields(selection: Selection) -> Selection:
    return selection.only(lambda path: not DAYS.is_reached_by(path))


def _last_order(selection: Selection) -> DataFrame:
    """Return the latest purchase timestamp, ignoring the selection's groupings and filters."""
    return selection.star.orders("purchased_at").agg(
        F.max("purchased_at").alias("last_order_at")
    )


def _revenue_share(selection: Selection) -> DataFrame:
    """Return each group's share of total revenue after filtering."""
    group_cols = selection.groups(ORDERS)
    totals = (
        selection.rows(ORDERS)
        .groupBy(group_cols)
        .agg(measures.revenue().alias("revenue"))
    )
    return totals.select(
        *group_cols,
        safe_divide("revenue", totals.agg(F.sum("revenue")).scalar()).alias(
            "revenue_share"
        ),
    )


def _repeat_rate(selection: Selection) -> DataFrame:
    """Return the share of each group's customers with multiple orders, counting orders across all dates."""
    group_cols = selection.groups(ORDERS)
    all_time = _without_date_fields(selection)
    customer_keys = [*all_time.groups(ORDERS), CUSTOMER_UNIQUE_ID]
    repeat_flags = (
        all_time.rows(ORDERS)
        .groupBy(customer_keys)
        .agg((count("*") > 1).alias("repeats"))
    )
    customers = (
        selection.rows(ORDERS)
        .select(*group_cols, CUSTOMER_UNIQUE_ID)
        .dropna(subset=[CUSTOMER_UNIQUE_ID])
        .distinct()
    )
    rate = safe_divide(count_if("repeats"), count("*"))
    return (
        lookup_join(customers, repeat_flags, customer_keys)
        .groupBy(group_cols)
        .agg(rate.alias("repeat_rate"))
    )


def _trend(selection: Selection) -> DataFrame:
    """Compute trends per group, summing current and prior-period revenue and taking the latest cumulative values."""
    all_time = _without_date_fields(selection)
    date_selection = selection.only(DAYS.is_reached_by)
    series = revenue_series(
        all_time.rows(ORDERS),
        all_time.groups(ORDERS),
        daily=not MONTHLY_FIELDS.issuperset(date_selection.paths),
    )
    dates = date_selection.rows(DAYS).select(
        col("date").alias("period"), *date_selection.groups(DAYS)
    )
    agg_exprs = alias_columns(
        period=F.min("period"),
        **{name: sum_or_null(name) for name in ("revenue", "revenue_pm", "revenue_py")},
        **{name: max_by(name, "period") for name in ACCUMULATED},
    )
    totals = (
        series.join(dates, "period").groupBy(selection.groups(ORDERS)).agg(*agg_exprs)
    )
    return with_growth(
        totals.withColumn("last_order_at", _last_order(selection).scalar())
    )


def _seller_rank(selection: Selection) -> DataFrame:
    """For groups with exactly one seller, return that seller's revenue rank under the non-seller filters."""
    group_cols = selection.groups(SELLER_MONTHS)
    all_sellers = selection.only(lambda path: path not in SELLER_FIELDS)
    partition_cols = all_sellers.groups(SELLER_MONTHS)
    totals = (
        all_sellers.rows(SELLER_MONTHS)
        .groupBy(*partition_cols, "seller_id")
        .agg(measures.seller_revenue().alias("revenue"))
    )
    ranked = with_rank(
        materialize(totals, "sellers"), "revenue", {"seller_rank": partition_cols}
    )
    single_seller_id = when(
        F.min("seller_id") == F.max("seller_id"), F.min("seller_id")
    ).alias("seller_id")
    seller_per_group = (
        selection.rows(SELLER_MONTHS).groupBy(group_cols).agg(single_seller_id)
    )
    return lookup_join(seller_per_group, ranked, [*partition_cols, "seller_id"], "left")


# Measures that depend on rows outside their own group, mapped to the query that computes them.
COMPARISONS: dict[str, Callable[[Selection], DataFrame]] = {
    "last_order_at": _last_order,
    "revenue_share": _revenue_share,
    "repeat_rate": _repeat_rate,
    "seller_rank": _seller_rank,
    **dict.fromkeys(("revenue_pm", "mom", "revenue_py", "yoy", *ACCUMULATED), _trend),
}
MEASURES = (*AGGREGATES, *COMPARISONS)
OVERVIEW = (
    "revenue",
    "revenue_share",
    "yoy",
    "customers",
    "item_revenue",
    "avg_score",
    "voucher_share",
)


def _parts(selection: Selection, names: Sequence[str]) -> list[DataFrame]:
    """Batch the measures into as few queries as possible, each grouped by its applicable fields."""
    aggregates = defaultdict(dict)
    comparisons = defaultdict(list)
    for name in names:
        if name in AGGREGATES:
            entity, measure = AGGREGATES[name]
            aggregates[entity][name] = measure()
        else:
            comparisons[COMPARISONS[name]].append(name)

    measure_dfs = [
        selection.rows(entity)
        .groupBy(selection.groups(entity))
        .agg(*alias_columns(**agg_exprs))
        for entity, agg_exprs in aggregates.items()
    ]
    for query, measure_cols in comparisons.items():
        df = query(selection)
        measure_dfs.append(
            df.select(
                *(name for name in map(field_name, selection.by) if name in df.columns),
                *measure_cols,
            )
        )
    return measure_dfs


def _has_field(star: Star, path: str) -> bool:
    mart, _, column = path.partition(".")
    return mart in MARTS and column in star[mart].columns


def evaluate(
    star: Star,
    names: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, Filter] | None = None,
    role: str | None = None,
) -> DataFrame:
    """Evaluate the named measures for each combination of the `by` fields that has data.

    Filters and groupings propagate from dimensions to facts, and from orders to their reviews and
    payments. If a field does not apply to a measure, the measure repeats across that field's values. For
    example, order revenue is the same for every product category; use `item_revenue` for that breakdown.
    """
    selection = Selection(
        RegionalStar(star, [role]) if role else star, by, filters or {}
    )
    unknown = [name for name in names if name not in MEASURES]
    unknown += [path for path in selection.paths if not _has_field(star, path)]
    if unknown:
        raise LookupError(f"no such measure or field: {', '.join(unknown)}")

    group_cols = list(map(field_name, by))
    measure_dfs = _parts(selection, names)
    full_grain_dfs = [df for df in measure_dfs if set(group_cols) <= set(df.columns)]
    if not full_grain_dfs:
        raise ValueError(
            f"none of the measures can be grouped by all of {', '.join(by)}"
        )
    result = union_by_name(full_grain_dfs)
    result = result.groupBy(group_cols).agg(
        *(F.max(name).alias(name) for name in result.columns if name not in group_cols)
    )
    for df in (df for df in measure_dfs if df not in full_grain_dfs):
        if join_keys := [name for name in group_cols if name in df.columns]:
            result = lookup_join(result, df, join_keys, "left")
        else:
            result = result.withColumns(
                {name: df.select(name).scalar() for name in df.columns}
            )
    return (
        result.dropna(how="all", subset=list(names)) if group_cols else result
    ).select(*group_cols, *names)


def semantic_model_query(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = OVERVIEW,
    by: Sequence[str] = ("dim_date.year", "dim_customer.state"),
    filters: Mapping[str, Filter] | None = None,
    role: str | None = None,
) -> DataFrame:
    """Evaluate measures on the marts of `folder`. Defaults to an overview by year and customer state."""
    star = open_stored_star(spark, folder)
    # Concurrently build any required fact tables that have not been derived yet.
    map_concurrently(
        spark,
        {AGGREGATES[name][0].mart for name in names if name in AGGREGATES},
        star.__getitem__,
    )
    return evaluate(star, names, by, filters, role)
