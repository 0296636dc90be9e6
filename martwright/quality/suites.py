"""The warehouse's 85 data tests: 29 for the staging layer, 47 for the marts, and 9 for business rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from martwright.models.inputs import FeedInputs, Inputs
from martwright.models.rules import (
    INSTALLMENT_RANGE,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    SCORE_RANGE,
)
from martwright.models.staging import STAGING_MODELS
from martwright.models.star import MART_KEYS, DerivedStar, Star, open_stored_star
from martwright.operators.history import find_history_violations
from martwright.quality import conditions
from martwright.quality.audits import (
    find_fact_mismatches,
    find_reviews_sent_before_purchase,
)
from martwright.quality.checks import (
    WARN,
    Assertion,
    DataTest,
    ForeignKey,
    UniqueKey,
    ModelReader,
    RowRule,
    failed_tests,
    run_tests,
)
from martwright.sources.feeds import Feeds
from martwright.sources.tables import CUSTOMER_UNIQUE_ID


def not_null(model: str, *columns: str) -> list[DataTest]:
    return [
        DataTest("not_null", column, RowRule(model, f"{column} IS NULL"))
        for column in columns
    ]


def non_negative(model: str, *columns: str) -> list[DataTest]:
    return [
        DataTest(
            "non_negative", column, RowRule(model, conditions.any_negative(column))
        )
        for column in columns
    ]


def not_null_and_non_negative(model: str, *columns: str) -> list[DataTest]:
    """Build not-null and non-negative tests for each column."""
    return [*not_null(model, *columns), *non_negative(model, *columns)]


def not_null_and_unique(model: str, *columns: str) -> list[DataTest]:
    """Build not-null and uniqueness tests for each column individually."""
    return [
        *not_null(model, *columns),
        *(DataTest("unique", column, UniqueKey(model, [column])) for column in columns),
    ]


def unique_key(model: str, *columns: str) -> DataTest:
    return DataTest("unique", "key", UniqueKey(model, columns or MART_KEYS[model]))


def between(model: str, column: str, bounds: tuple[int, int]) -> DataTest:
    return DataTest(
        "between", column, RowRule(model, conditions.not_between(column, bounds))
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> DataTest:
    return DataTest(
        "accepted_values", column, RowRule(model, conditions.not_in(column, values))
    )


def relationship(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> DataTest:
    return DataTest(
        "relationships",
        column,
        ForeignKey(model, column, parent, parent_column or column),
    )


STAGING_TESTS = (
    unique_key("stg_orders", "order_id"),
    *not_null(
        "stg_orders", "order_id", CUSTOMER_UNIQUE_ID, "purchased_at", "order_status"
    ),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    unique_key("stg_order_items", "order_id", "order_item_id"),
    *not_null("stg_order_items", "order_id"),
    *not_null_and_non_negative("stg_order_items", "price", "freight_value"),
    relationship("stg_order_items", "order_id", "stg_orders"),
    relationship("stg_order_items", "product_id", "stg_products"),
    relationship("stg_order_items", "seller_id", "stg_sellers"),
    unique_key("stg_payments", "order_id", "payment_sequential"),
    *not_null_and_non_negative("stg_payments", "payment_value"),
    accepted_values("stg_payments", "payment_type", PAYMENT_TYPES),
    relationship("stg_payments", "order_id", "stg_orders"),
    unique_key("stg_reviews", "review_id", "order_id"),
    between("stg_reviews", "score", SCORE_RANGE),
    relationship("stg_reviews", "order_id", "stg_orders"),
    unique_key("stg_products", "product_id"),
    *not_null("stg_products", "product_id", "category"),
    unique_key("stg_sellers", "seller_id"),
    *not_null("stg_sellers", "seller_id", "state"),
)

MART_TESTS = (
    *not_null_and_unique("dim_date", "date_key", "date"),
    *not_null_and_unique("dim_customer", "customer_sk"),
    *not_null("dim_customer", CUSTOMER_UNIQUE_ID, "state"),
    *not_null_and_unique("dim_product", "product_sk", "product_id"),
    *not_null_and_unique("dim_seller", "seller_sk", "seller_id"),
    *not_null_and_unique("fct_orders", "order_id"),
    *not_null(
        "fct_orders", "customer_sk", "purchase_date_key", "customer_order_number"
    ),
    *not_null_and_non_negative("fct_orders", "gross_revenue", "payment_value"),
    relationship("fct_orders", "customer_sk", "dim_customer"),
    relationship("fct_orders", "purchase_date_key", "dim_date", "date_key"),
    unique_key("fct_order_items"),
    *not_null("fct_order_items", "product_sk", "seller_sk"),
    *not_null_and_non_negative("fct_order_items", "item_revenue"),
    relationship("fct_order_items", "order_id", "fct_orders"),
    relationship("fct_order_items", "product_sk", "dim_product"),
    relationship("fct_order_items", "seller_sk", "dim_seller"),
    relationship("fct_order_items", "purchase_date_key", "dim_date", "date_key"),
    unique_key("fct_payments"),
    between("fct_payments", "installments", INSTALLMENT_RANGE),
    relationship("fct_payments", "order_id", "fct_orders"),
    unique_key("fct_reviews"),
    between("fct_reviews", "score", SCORE_RANGE),
    relationship("fct_reviews", "order_id", "fct_orders"),
    relationship("fct_reviews", "sent_date_key", "dim_date", "date_key"),
    unique_key("mart_seller_monthly"),
    *non_negative("mart_seller_monthly", "late_orders"),
    unique_key("mart_customer_cohorts"),
    between("mart_customer_cohorts", "retention_rate", (0, 1)),
)


def _find_current_version_violations(read_model: ModelReader) -> DataFrame:
    return (
        read_model("dim_customer")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(count_if("is_current").alias("current"))
        .filter("current != 1")
    )


def _find_version_gaps_and_overlaps(read_model: ModelReader) -> DataFrame:
    return find_history_violations(
        read_model("dim_customer"), CUSTOMER_UNIQUE_ID, starts_at="address_effective_at"
    )


def _find_mismatched_orders(read_model: ModelReader) -> DataFrame:
    return find_fact_mismatches(read_model("fct_orders"), read_model("fct_order_items"))


def _find_early_reviews(read_model: ModelReader) -> DataFrame:
    return find_reviews_sent_before_purchase(
        read_model("fct_reviews"), read_model("fct_orders")
    )


# The two WARN tests cover known source data issues: they are reported but do not block a refresh.
BUSINESS_RULE_TESTS = (
    DataTest(
        "cohort_starts_full",
        None,
        RowRule("mart_customer_cohorts", conditions.COHORT_SIZE_MISMATCH),
    ),
    DataTest(
        "delivered_has_date",
        None,
        RowRule("fct_orders", conditions.DELIVERED_WITHOUT_DATE),
        WARN,
    ),
    DataTest(
        "lifecycle_ordered",
        None,
        RowRule("fct_orders", conditions.APPROVED_BEFORE_PURCHASE),
    ),
    DataTest(
        "answered_has_score",
        None,
        RowRule("fct_reviews", conditions.SCORE_ANSWER_MISMATCH),
    ),
    DataTest(
        "review_after_purchase",
        None,
        Assertion("fct_reviews", _find_early_reviews),
        WARN,
    ),
    DataTest(
        "item_status_matches",
        None,
        Assertion("fct_order_items", _find_mismatched_orders, "wrong_status_items"),
    ),
    DataTest(
        "revenue_equals_items",
        None,
        Assertion(
            "fct_orders", _find_mismatched_orders, "gross_revenue != item_revenue"
        ),
    ),
    DataTest(
        "one_current_version",
        None,
        Assertion("dim_customer", _find_current_version_violations),
    ),
    DataTest(
        "versions_tile",
        None,
        Assertion("dim_customer", _find_version_gaps_and_overlaps, "breaks"),
    ),
)

ALL_TESTS = (*STAGING_TESTS, *MART_TESTS, *BUSINESS_RULE_TESTS)
SUITES = {
    "all": ALL_TESTS,
    "staging": STAGING_TESTS,
    "marts": MART_TESTS,
    "rules": BUSINESS_RULE_TESTS,
}


def run_suite(tests: Sequence[DataTest], inputs: Inputs, star: Star) -> DataFrame:
    """Run tests against the staging models built from `inputs` and the marts in `star`."""

    def read_model(name: str) -> DataFrame:
        return (
            STAGING_MODELS[name](inputs.table) if name in STAGING_MODELS else star[name]
        )

    return run_tests(inputs.spark, tests, read_model)


def _to_hashed_key_test(test: DataTest) -> DataTest:
    """Rewrite a composite-key uniqueness test to check the key's hash. It fails whenever the original would."""
    if not isinstance(test.check, UniqueKey) or len(test.check.columns) == 1:
        return test
    return replace(
        test,
        check=UniqueKey(
            test.check.model, [f"hex(xxhash64({', '.join(test.check.columns)}))"]
        ),
    )


def suite_failures(
    tests: Sequence[DataTest], inputs: Inputs, star: Star
) -> dict[str, list[str]]:
    """Return the names of the failed tests, grouped by severity.

    Composite keys are shuffled as hashes. Full keys are compared only if a hash is duplicated, to rule out collisions.
    """
    failures = failed_tests(
        run_suite(list(map(_to_hashed_key_test, tests)), inputs, star)
    )
    names_to_recheck = {
        test.name
        for test in tests
        if test.name in failures[test.severity] and test != _to_hashed_key_test(test)
    }
    if not names_to_recheck:
        return failures
    confirmed_failures = failed_tests(
        run_suite(
            [test for test in tests if test.name in names_to_recheck], inputs, star
        )
    )
    return {
        severity: sorted(
            [
                *(name for name in names if name not in names_to_recheck),
                *confirmed_failures[severity],
            ]
        )
        for severity, names in failures.items()
    }


def staging_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test the keys, required values, foreign keys, ranges and accepted values of the staging layer."""
    inputs = FeedInputs(Feeds(spark, folder))
    return run_suite(STAGING_TESTS, inputs, DerivedStar(inputs)).drop("severity")


def mart_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test the keys, referential integrity and value ranges of the star schema."""
    return run_tests(
        spark, MART_TESTS, open_stored_star(spark, folder).__getitem__
    ).drop("severity")


def business_rule_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test the rules that span several columns or tables of the star schema."""
    return run_tests(
        spark, BUSINESS_RULE_TESTS, open_stored_star(spark, folder).__getitem__
    ).drop("model", "column_name")
