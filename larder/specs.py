"""Feed definitions and table schemas.

A feed is described once and every layer derives its columns from that
description, so the sales and inventory jobs are the same code run with two
specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """One landed text feed of date, product, store and quantity lines."""

    name: str  # feed name, also the prefix of its landing paths
    date_col: str  # landing column holding the business date text
    qty_col: str  # landing column holding the quantity text
    silver_qty: str  # quantity column name from silver on
    trim_keys: bool  # silver trims product and store keys
    type_qty: bool  # silver casts the quantity to INT
    skip_if_empty: bool  # bronze keeps the old table when a run has no rows
    product_col: str = "product_name"
    store_col: str = "store_id"

    @property
    def landing_columns(self) -> list[str]:
        return [self.date_col, self.product_col, self.store_col, self.qty_col]

    @property
    def landing_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.landing_columns])

    @property
    def bronze_schema(self) -> T.StructType:
        return T.StructType(self.landing_schema.fields + [T.StructField("load_date", T.DateType())])

    @property
    def silver_schema(self) -> T.StructType:
        qty_type = T.IntegerType() if self.type_qty else T.StringType()
        return T.StructType(
            [
                T.StructField(self.date_col, T.DateType()),
                T.StructField(self.product_col, T.StringType()),
                T.StructField(self.store_col, T.StringType()),
                T.StructField(self.silver_qty, qty_type),
            ]
        )


SALES = FeedSpec(
    name="sales",
    date_col="sale_date",
    qty_col="quantity_sold",
    silver_qty="qty_sold",
    trim_keys=False,
    type_qty=False,
    skip_if_empty=True,
)

INVENTORY = FeedSpec(
    name="inventory",
    date_col="inventory_date",
    qty_col="inventory_qty",
    silver_qty="qty_on_hand",
    trim_keys=True,
    type_qty=True,
    skip_if_empty=False,
)

FEEDS = {SALES.name: SALES, INVENTORY.name: INVENTORY}

# Fields of one API order line (JSON Lines); every value is landed as text.
API_FIELDS = [
    "order_ref",
    "sale_date",
    "product_name",
    "store_id",
    "quantity_sold",
    "channel",
    "promo_code",
]

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("drop_folder", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("pack_size", T.StringType()),
        T.StructField("retail_price", T.DoubleType()),
        T.StructField("version", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Reject reasons of the validated silver feeds, in the order they are tested.
REJECT_REASONS = ["bad_date", "missing_key", "bad_quantity", "date_mismatch"]
