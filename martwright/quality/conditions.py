"""SQL conditions that match rows violating a rule. A comparison with null is never a violation."""

from __future__ import annotations

from collections.abc import Sequence

APPROVED_BEFORE_PURCHASE = "approved_at < purchased_at"
DELIVERED_WITHOUT_DATE = "order_status = 'delivered' AND delivered_customer_at IS NULL"
SCORE_ANSWER_MISMATCH = "isnull(score) != isnull(answered_at)"
SENT_BEFORE_PURCHASE = "date(sent_at) < date(purchased_at)"
COHORT_SIZE_MISMATCH = "months_since_first = 0 AND active_customers != cohort_size"


def any_negative(*columns: str) -> str:
    return " OR ".join(f"{column} < 0" for column in columns)


def not_between(column: str, bounds: tuple[int, int]) -> str:
    return f"{column} NOT BETWEEN {bounds[0]} AND {bounds[1]}"


def not_in(column: str, values: Sequence[str]) -> str:
    return f"{column} NOT IN ({', '.join(map(repr, values))})"
