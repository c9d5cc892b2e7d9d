"""Validation of landed lines into typed rows tagged with a reject reason.

Every input line gives exactly one output row. Valid rows have a NULL
``reject_reason``; a bad row carries the first rule it breaks, so valid plus
rejected always equals the input and nothing is silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import parse_day_first, parse_drop_folder
from larder.functions.json import parse_object, text_field
from larder.functions.numbers import parse_int
from larder.functions.text import clean_key, trim_spaces
from larder.operators.standardize import source_file
from larder.specs import API_FIELDS, FeedSpec


def first_reason(*rules: tuple[str, F.Column]) -> F.Column:
    """The name of the first rule whose condition holds, else NULL."""
    out = None
    for name, broken in rules:
        out = F.when(broken, F.lit(name)) if out is None else out.when(broken, F.lit(name))
    return out


def clean_feed(lines: DataFrame, spec: FeedSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Trim and type landed feed lines and tag each with its reject reason.

    Rules, in order: ``bad_date`` (no strict ``dd-MM-yyyy`` day),
    ``missing_key`` (product or store NULL or blank), ``bad_quantity`` (not
    a 32-bit whole number), ``date_mismatch`` (business date after the drop
    date). Lines dated before their drop are late, not bad.

    Output: date, product, store, quantity (INT), drop_date, reject_reason,
    then the lineage columns ``drop_folder``, ``file_name``, ``source_file``,
    and the columns of ``lines`` named in ``carry``, unchanged.
    """
    date = parse_day_first(trim_spaces(spec.date_col))
    product = clean_key(spec.product_col)
    store = clean_key(spec.store_col)
    qty = parse_int(spec.qty_col)
    drop_date = parse_drop_folder("drop_folder")
    typed = lines.select(
        date.alias(spec.date_col),
        product.alias(spec.product_col),
        store.alias(spec.store_col),
        qty.alias(spec.silver_qty),
        drop_date.alias("drop_date"),
        "drop_folder",
        "file_name",
        *carry,
    )
    reason = first_reason(
        ("bad_date", F.col(spec.date_col).isNull()),
        ("missing_key", F.col(spec.product_col).isNull() | F.col(spec.store_col).isNull()),
        ("bad_quantity", F.col(spec.silver_qty).isNull()),
        ("date_mismatch", F.col(spec.date_col) > F.col("drop_date")),
    )
    return typed.select(
        spec.date_col,
        spec.product_col,
        spec.store_col,
        spec.silver_qty,
        "drop_date",
        reason.alias("reject_reason"),
        "drop_folder",
        "file_name",
        source_file(spec.name).alias("source_file"),
        *carry,
    )


def valid_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("reject_reason").isNull())


def rejected_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("reject_reason").isNotNull())


_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_api_line(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines order text into text fields by exact name.

    A JSON string gives its content unchanged, a JSON number its literal
    text, JSON null or a missing field NULL; ``promo_code`` comes from
    ``promo.code``. ``is_object`` is false for a line that is not one complete
    JSON object; its fields are then NULL. ``qty_int`` is the quantity when it
    is a JSON integer, or a JSON string of only digits, within 32-bit range.
    """
    texts = [name for name in API_FIELDS if name != "promo_code"]
    doc = F.col("_doc")
    is_object = doc.isNotNull()
    promo_code = F.from_json(doc["promo"], "code string")["code"]
    fields = {name: promo_code if name == "promo_code" else text_field("line", doc, name) for name in API_FIELDS}
    quantity = F.from_json("line", "quantity_sold variant")["quantity_sold"]
    qty_type = F.schema_of_variant(quantity)
    qty_int = F.when(
        is_object & (qty_type.isin(*_INT_TYPES) | ((qty_type == "STRING") & doc["quantity_sold"].rlike(r"^[0-9]+\z"))),
        doc["quantity_sold"].try_cast("int"),
    )
    lines = lines.withColumn("_doc", parse_object("line", ", ".join(f"{name} string" for name in [*texts, "promo"])))
    return lines.select(
        "drop_folder",
        "file_name",
        "line",
        is_object.alias("is_object"),
        *[fields[n].alias(n) for n in API_FIELDS],
        qty_int.alias("qty_int"),
    )


def clean_api_orders(lines: DataFrame) -> DataFrame:
    """Validate API order lines; one output row per input line.

    Rules, in order: ``corrupt_json``, ``missing_key`` (order, product or
    store), ``bad_date``, ``bad_quantity``, ``duplicate_order``. Of the copies
    of one order that pass the earlier rules, the one from the earliest drop
    folder, then file, is kept; every other copy is a duplicate.
    """
    parsed = parse_api_line(lines)
    typed = parsed.select(
        "drop_folder",
        "file_name",
        "line",
        "is_object",
        clean_key("order_ref").alias("order_ref"),
        parse_day_first("sale_date").alias("sale_date"),
        clean_key("product_name").alias("product_name"),
        clean_key("store_id").alias("store_id"),
        F.col("qty_int").alias("qty_sold"),
        F.lower("channel").alias("channel"),
        parse_drop_folder("drop_folder").alias("drop_date"),
    )
    early = first_reason(
        ("corrupt_json", ~F.col("is_object")),
        ("missing_key", F.col("order_ref").isNull() | F.col("product_name").isNull() | F.col("store_id").isNull()),
        ("bad_date", F.col("sale_date").isNull()),
        ("bad_quantity", F.col("qty_sold").isNull()),
    )
    tagged = typed.withColumn("reject_reason", early)
    out_cols = [
        "order_ref",
        "sale_date",
        "product_name",
        "store_id",
        "qty_sold",
        "channel",
        "drop_date",
        "reject_reason",
        "drop_folder",
        "file_name",
        "line",
    ]
    # Only rows that passed the earlier rules compete for an order. They are
    # windowed by order reference (near-unique, so evenly spread); rejected
    # rows, NULL references included, are keyed by their own line instead,
    # so they never pile into one window partition. One pass, no split.
    passed = F.col("reject_reason").isNull()
    key = F.when(passed, F.col("order_ref")).otherwise(
        F.xxhash64("drop_folder", "file_name", "line").cast("string")
    )
    first_copy = Window.partitionBy(passed.alias("_passed"), key.alias("_key")).orderBy(
        "drop_folder", "file_name", "line"
    )
    reason = F.when(passed & (F.row_number().over(first_copy) > 1), F.lit("duplicate_order")).otherwise(
        F.col("reject_reason")
    )
    return tagged.withColumn("reject_reason", reason).select(*out_cols)
