"""Row-level data quality audits that identify the records to fix."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from martwright.functions.keys import row_key
from martwright.functions.numbers import null_to_zero, total
from martwright.models.rules import (
    INSTALLMENT_RANGE,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    SCORE_RANGE,
)
from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.skew import lookup_join
from martwright.quality import conditions
from martwright.quality.checks import (
    ERROR,
    WARN,
    ForeignKey,
    UniqueKey,
    find_violations,
)
from martwright.sources.feeds import Feeds
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TABLES
from martwright.storefront.export import Export

SOURCE_RULES = {
    "orders": {
        "unknown_status": conditions.not_in("order_status", ORDER_STATUSES),
        "approved_before_purchase": conditions.APPROVED_BEFORE_PURCHASE,
        "delivered_without_date": conditions.DELIVERED_WITHOUT_DATE,
    },
    "order_items": {
        "negative_amount": conditions.any_negative("price", "freight_value"),
    },
    "order_payments": {
        "negative_amount": conditions.any_negative("payment_value"),
        "unknown_type": conditions.not_in("payment_type", PAYMENT_TYPES),
        "installments_out_of_range": conditions.not_between(
            "installments", INSTALLMENT_RANGE
        ),
    },
    "order_reviews": {
        "score_out_of_range": conditions.not_between("score", SCORE_RANGE),
        "score_answer_mismatch": conditions.SCORE_ANSWER_MISMATCH,
        "sent_before_purchase": conditions.SENT_BEFORE_PURCHASE,
    },
}
WARNINGS = ("delivered_without_date", "sent_before_purchase")

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("orders", CUSTOMER_UNIQUE_ID, "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("order_payments", "order_id", "orders"),
    ("order_reviews", "order_id", "orders"),
)


def _with_purchase_time(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    return lookup_join(
        reviews, orders.select("order_id", "purchased_at"), "order_id", "left"
    )


def find_reviews_sent_before_purchase(
    reviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return reviews whose request date is earlier than the order's purchase date."""
    return _with_purchase_time(reviews, orders).filter(conditions.SENT_BEFORE_PURCHASE)


def find_fact_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose status or revenue (to the cent) differs between the order and item fact tables."""
    items_by_status = items.groupBy(
        "order_id", col("order_status").alias("item_status")
    )
    item_totals = items_by_status.agg(
        *alias_columns(items=count("*"), revenue=F.sum("item_revenue"))
    )
    wrong_status_count = when(col("item_status") != col("order_status"), col("items"))
    return (
        orders.join(item_totals, "order_id", "left")
        .groupBy("order_id", "gross_revenue")
        .agg(
            *alias_columns(
                wrong_status_items=null_to_zero(F.sum(wrong_status_count)),
                item_revenue=total("revenue"),
            )
        )
        .filter("wrong_status_items > 0 OR gross_revenue != item_revenue")
        .select("order_id", "wrong_status_items", "gross_revenue", "item_revenue")
    )


def rule_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return source records whose latest version violates a value or lifecycle rule, one row per violation."""
    read_current = cache(Feeds(spark, folder).current)

    def find_table_violations(table: str) -> DataFrame:
        df = (
            _with_purchase_time(read_current(table), read_current("orders"))
            if table == "order_reviews"
            else read_current(table)
        )
        stack_args = ", ".join(
            f"'{rule}', {condition}" for rule, condition in SOURCE_RULES[table].items()
        )
        rule_results = df.selectExpr(
            f"stack({len(SOURCE_RULES[table])}, {stack_args}) AS (rule, broken)",
            *TABLES[table].key,
        )
        output_columns = alias_columns(
            table_name=table, rule=col("rule"), row_key=row_key(TABLES[table].key)
        )
        return rule_results.filter("broken").select(output_columns)

    severity = when(col("rule").isin(*WARNINGS), WARN).otherwise(ERROR)
    return union_by_name(map(find_table_violations, SOURCE_RULES)).withColumn(
        "severity", severity
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values that have no parent row, with the number of child rows referencing each."""
    feeds = Feeds(spark, folder)
    # Keys are never deleted, so any version of a parent row proves that it exists.
    tables = {f"any {parent}": feeds.versions(parent) for _, _, parent in FOREIGN_KEYS}
    tables |= {
        child: feeds.current(child) for child in {child for child, _, _ in FOREIGN_KEYS}
    }
    checks = {
        f"{child}.{column}": ForeignKey(child, column, f"any {parent}", column)
        for child, column, parent in FOREIGN_KEYS
    }
    return find_violations(spark, tables.__getitem__, checks).selectExpr(
        "split_part(label, '.', 1) AS table_name",
        "split_part(label, '.', 2) AS column_name",
        "value AS missing_id",
        "rows AS child_rows",
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate values of key-like columns in the storefront export and the feeds."""
    feeds = Feeds(spark, folder)
    export = Export(spark, folder)
    tables = {
        "export_orders": export.raw_orders(),
        "export_customers": export.raw_customers(),
        "item_versions": feeds.versions("order_items"),
        "reviews": feeds.versions("order_reviews")
        .select("review_id", "order_id")
        .distinct(),
    }
    checks = {
        "export_orders": UniqueKey("export_orders", ["order_id"]),
        "export_customers": UniqueKey("export_customers", ["customer_id"]),
        "order_items": UniqueKey("item_versions", TABLES["order_items"].key),
        "review_id": UniqueKey("reviews", ["review_id"]),
    }
    return find_violations(spark, tables.__getitem__, checks).toDF(
        "check_name", "key_value", "occurrences"
    )
