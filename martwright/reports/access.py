"""Row-level security that restricts report users to the sellers in specific states."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, upper

from martwright.functions.numbers import null_to_zero
from martwright.models.star import Star, open_star
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.operators.ranking import with_rank
from martwright.operators.skew import find_hot_keys, salted_lookup_join
from martwright.reports import measures
from martwright.reports.periods import explode_with_all, calendar_year
from martwright.reports.sellers import seller_totals
from martwright.session import materialize

# Each role is named after the seller state it can access.
ROLES = ("SP", "RJ", "MG")


class RegionalStar(Star):
    """A view of the marts filtered to the sellers in `states`. Orders are not restricted."""

    def __init__(self, star: Star, states: Collection[str]):
        self._star = star
        self._states = [state.upper() for state in states]

    def __getitem__(self, mart: str) -> DataFrame:
        df = self._star[mart]
        match mart:
            case "dim_seller":
                return df.filter(col("state").isin(self._states))
            case "mart_seller_monthly":
                return df.filter(col("seller_state").isin(self._states))
            case "fct_order_items":
                return self._of_own_sellers(df)
        return df

    def orders(self, *columns: str) -> DataFrame:
        return self._star.orders(*columns)

    def items(self) -> DataFrame:
        return self._of_own_sellers(self._star.items())

    def _of_own_sellers(self, items: DataFrame) -> DataFrame:
        return salted_lookup_join(
            items, self["dim_seller"].select("seller_sk"), "seller_sk", "left_semi"
        )


def grants(spark: SparkSession, folder: str) -> DataFrame:
    """Read the access list in `folder` as distinct pairs of user `email` and permitted `seller_state`."""
    access_list = spark.read.schema("email string, state string").parquet(
        f"{folder}/user_region.parquet"
    )
    return (
        access_list.dropna()
        .select(alias_columns(email=lower("email"), seller_state=upper("state")))
        .distinct()
    )


def restrict_to_user(email: str, star: Star, grants_df: DataFrame) -> Star:
    """Restrict the marts to the seller states granted to a user. Users not on the access list see no sellers."""
    user_grants = grants_df.filter(col("email") == lower(lit(email)))
    return RegionalStar(star, [row.seller_state for row in user_grants.collect()])


def seller_region_roles(
    spark: SparkSession, folder: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Return the seller metrics visible to each role, along with the unrestricted revenue of all orders."""
    star = RegionalStar(open_star(spark, folder), roles)
    sellers = star["dim_seller"].select(col("state").alias("role"), "seller_id")
    sales = star["mart_seller_monthly"].select(
        col("seller_state").alias("role"), "items", "revenue"
    )
    metrics = alias_columns(
        sellers=count("seller_id"),
        items_sold=null_to_zero(F.sum("items")),
        seller_revenue=measures.seller_revenue(),
    )
    order_revenue = (
        star.orders("order_status", "gross_revenue").agg(measures.revenue()).scalar()
    )
    by_role = (
        union_by_name([sellers, sales, labels(spark, "role", roles)])
        .groupBy("role")
        .agg(*metrics)
    )
    return by_role.withColumn("order_revenue", order_revenue)


def user_region_access(
    spark: SparkSession, folder: str, grants_folder: str | None = None
) -> DataFrame:
    """Return the monthly seller metrics visible to each user on the access list.

    Each seller belongs to one state, so metrics are pre-aggregated by state before the join to users.
    """
    seller_monthly = open_star(spark, folder)["mart_seller_monthly"].dropna(
        subset=["month"]
    )
    state_totals = seller_monthly.groupBy("seller_state", "month").agg(
        *alias_columns(
            sellers=count("*"), items=F.sum("items"), revenue=measures.seller_revenue()
        )
    )
    by_user_month = (
        grants(spark, grants_folder or folder)
        .join(state_totals, "seller_state")
        .groupBy("email", "month")
    )
    return by_user_month.agg(
        *alias_columns(
            sellers=F.sum("sellers"),
            items_sold=F.sum("items"),
            revenue=measures.seller_revenue(),
        )
    )


def restricted_seller_report(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ROLES,
    grants_folder: str | None = None,
) -> DataFrame:
    """Return the seller scorecard visible to each role and user, per year and for 'all'.

    A seller's metrics and in-state rank are the same for every viewer with access to that state, so they are
    computed once. Only `revenue_rank`, which spans a viewer's states, is computed per viewer.
    """
    seller_monthly = open_star(spark, folder)["mart_seller_monthly"].withColumn(
        "year", explode_with_all(calendar_year(spark, "month"))
    )
    totals = materialize(
        seller_totals(seller_monthly, ["year"], months=count("*")), "sellers"
    )
    ranked_by_state = with_rank(
        totals, "revenue", {"state_rank": ["year", "seller_state"]}
    )

    role_grants = labels(spark, "viewer", roles).select(
        "*", *alias_columns(viewer_kind="role", seller_state=upper("viewer"))
    )
    grants_df = grants(spark, grants_folder or folder)
    user_grants = grants_df.select(
        "seller_state", *alias_columns(viewer=col("email"), viewer_kind="user")
    )
    visible_sellers = salted_lookup_join(
        ranked_by_state,
        union_by_name([role_grants, user_grants]),
        "seller_state",
        hot=find_hot_keys(totals, "seller_state"),
    )
    partition_columns = ["viewer_kind", "viewer", "year"]
    metric_columns = [
        "months",
        "revenue",
        "orders",
        "late_rate",
        "avg_review_score",
        "revenue_rank",
        "state_rank",
    ]
    ranked = with_rank(
        materialize(visible_sellers, "visible-sellers"),
        "revenue",
        {"revenue_rank": partition_columns},
    )
    return ranked.select(
        *partition_columns,
        "seller_id",
        "seller_state",
        *metric_columns,
        "late_flag",
        "score_flag",
    )
