"""Primary keys and schemas for the eight tables in the order database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(12,2)"
CUSTOMER_UNIQUE_ID = "customer_unique_id"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def stamped_columns(self) -> dict[str, str]:
        """Business columns plus the audit timestamps `created_at` (first insert) and `updated_at` (this version)."""
        return {**self.columns, "created_at": TIME, "updated_at": TIME}


TABLES = {
    "category_translation": Table(
        ("category_name",),
        {"category_name": TEXT, "category_name_english": TEXT},
    ),
    "customers": Table(
        (CUSTOMER_UNIQUE_ID,),
        {
            CUSTOMER_UNIQUE_ID: TEXT,
            "zip_code_prefix": TEXT,
            "city": TEXT,
            "state": TEXT,
            "address_updated_at": TIME,
        },
    ),
    "sellers": Table(
        ("seller_id",),
        {"seller_id": TEXT, "zip_code_prefix": TEXT, "city": TEXT, "state": TEXT},
    ),
    "products": Table(
        ("product_id",),
        {
            "product_id": TEXT,
            "category_name": TEXT,
            "name_length": "int",
            "description_length": "int",
            "photos_qty": "int",
            "weight_g": "int",
            "length_cm": "int",
            "height_cm": "int",
            "width_cm": "int",
        },
    ),
    "orders": Table(
        ("order_id",),
        {
            "order_id": TEXT,
            "customer_id": TEXT,
            CUSTOMER_UNIQUE_ID: TEXT,
            "order_status": TEXT,
            "purchased_at": TIME,
            "approved_at": TIME,
            "delivered_carrier_at": TIME,
            "delivered_customer_at": TIME,
            "estimated_delivery_date": "date",
        },
    ),
    "order_items": Table(
        ("order_id", "order_item_id"),
        {
            "order_id": TEXT,
            "order_item_id": "bigint",
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_at": TIME,
            "price": MONEY,
            "freight_value": MONEY,
        },
    ),
    "order_payments": Table(
        ("order_id", "payment_sequential"),
        {
            "order_id": TEXT,
            "payment_sequential": "bigint",
            "payment_type": TEXT,
            "installments": "int",
            "payment_value": MONEY,
        },
    ),
    "order_reviews": Table(
        ("review_id", "order_id"),
        {
            "review_id": TEXT,
            "order_id": TEXT,
            "score": "smallint",
            "comment_title": TEXT,
            "comment_message": TEXT,
            "sent_at": TIME,
            "answered_at": TIME,
        },
    ),
}
