"""Shared aggregate expressions that keep measures consistent across reports.

Rates are always ratios of totals, never averages of rates. An all-null row does not affect any measure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from martwright.functions.numbers import mean, percent, safe_divide, total
from martwright.models.rules import is_delivered_late, is_valid_sale
from martwright.sources.tables import CUSTOMER_UNIQUE_ID


def _value_if(condition: Column, col_name: str) -> Column:
    return when(condition, col(col_name))


# Order fact measures.


def revenue() -> Column:
    return total(_value_if(is_valid_sale(), "gross_revenue"))


def orders() -> Column:
    return count_if(is_valid_sale())


def average_order_value() -> Column:
    return safe_divide(revenue(), orders())


def freight_share() -> Column:
    return safe_divide(total(_value_if(is_valid_sale(), "freight_value")), revenue())


def customers() -> Column:
    return count_distinct(_value_if(is_valid_sale(), CUSTOMER_UNIQUE_ID))


def new_customers() -> Column:
    """Count customers whose first order is a valid sale. Each has one first order, so no distinct count is needed."""
    return count(_value_if(is_valid_sale() & col("is_first_order"), CUSTOMER_UNIQUE_ID))


def delivered_orders() -> Column:
    return count_if("is_delivered")


def late_orders() -> Column:
    return count_if(is_delivered_late())


def late_pct() -> Column:
    return percent(late_orders(), delivered_orders())


def on_time_rate() -> Column:
    return safe_divide(delivered_orders() - late_orders(), delivered_orders())


def avg_delivery_days() -> Column:
    return mean(_value_if(col("is_delivered"), "delivery_days"))


def avg_days_late() -> Column:
    """Average the delay over late orders of any status, including those canceled after a late delivery."""
    return mean(_value_if(col("is_late"), "delay_days"))


# Order item fact measures.


def items_sold() -> Column:
    return count_if(is_valid_sale())


def item_revenue() -> Column:
    return total(_value_if(is_valid_sale(), "item_revenue"))


# Review fact measures. Some require delivery flags joined from the order fact.


def reviews() -> Column:
    return count("review_id")


def response_rate() -> Column:
    return safe_divide(count_if("is_answered"), reviews())


def avg_score() -> Column:
    return mean("score")


def avg_score_late() -> Column:
    return mean(_value_if(col("is_late"), "score"))


def avg_score_on_time() -> Column:
    return mean(_value_if(col("is_delivered") & ~col("is_late"), "score"))


# Payment fact measures.


def payment_value() -> Column:
    return total("payment_value")


def voucher_share() -> Column:
    return safe_divide(
        total(_value_if(col("payment_type") == "voucher", "payment_value")),
        payment_value(),
    )


def avg_card_installments() -> Column:
    return mean(_value_if(col("payment_type") == "credit_card", "installments"))


# Seller mart measures.


def seller_revenue() -> Column:
    return total("revenue")


def seller_late_rate() -> Column:
    return safe_divide(F.sum("late_orders"), F.sum("delivered_orders"))


# Cohort mart measures.


def retention() -> Column:
    return safe_divide(F.sum("active_customers"), F.sum("cohort_size"))
