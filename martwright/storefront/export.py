"""Raw tables of the storefront export. All exported fields are strings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import literal_rows
from martwright.sources.files import Folder
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TEXT, to_ddl

# Mappings from exported field names to warehouse column names.
ORDER_FIELDS = {
    "order_id": "order_id",
    "customer_id": "customer_id",
    "order_status": "final_status",
    "order_purchase_timestamp": "purchased_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "delivered_carrier_at",
    "order_delivered_customer_date": "delivered_customer_at",
    "order_estimated_delivery_date": "estimated_delivery_date",
}
CUSTOMER_FIELDS = {
    "customer_id": "customer_id",
    "customer_unique_id": CUSTOMER_UNIQUE_ID,
    "customer_zip_code_prefix": "zip_code_prefix",
    "customer_city": "city",
    "customer_state": "state",
}
TRANSLATION_FIELDS = {
    "product_category_name": "category_name",
    "product_category_name_english": "category_name_english",
}
ZIP_WIDTH = 5


@dataclass(frozen=True)
class Export:
    """A folder with the exported orders and customers, and the unparsed CSV records of the other datasets."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/export_{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def raw_orders(self) -> DataFrame:
        return self._read("orders", to_ddl(dict.fromkeys(ORDER_FIELDS, TEXT)))

    def raw_customers(self) -> DataFrame:
        return self._read("customers", to_ddl(dict.fromkeys(CUSTOMER_FIELDS, TEXT)))

    def raw_translations(self) -> DataFrame:
        """Return the English category names, or an empty DataFrame if the export has none."""
        columns = dict.fromkeys(TRANSLATION_FIELDS, TEXT)
        if not Folder(self.spark, self.path("category_translation")).exists():
            return literal_rows(self.spark, columns, [])
        return self._read("category_translation", to_ddl(columns))

    def records(self) -> DataFrame:
        return self._read("records", "record_id bigint, dataset string, record string")
