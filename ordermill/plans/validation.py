"""Row-level validation rules and rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, isnull, when

ITEM_EVENTS = ("created_at", "shipped_at", "delivered_at", "returned_at")


def with_rejection_reasons(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons``: comma-separated names of the rules whose rejection condition is true."""
    violations = [when(condition, name) for name, condition in rules.items()]
    return df.withColumn("reasons", concat_ws(",", *violations))


def order_item_rules() -> dict[str, Column]:
    """Return the rejection conditions that exclude an order item from the marts, by rule name."""
    # An event is out of order if it is earlier than any preceding event. Nulls are ignored.
    out_of_order = [
        col(ITEM_EVENTS[i]) < greatest(*ITEM_EVENTS[: i + 1])
        for i in range(1, len(ITEM_EVENTS))
    ]
    return {
        "missing_order": isnull("order_id"),
        "missing_inventory_item": isnull("inventory_item_id"),
        "missing_price": isnull("sale_price"),
        "negative_price": col("sale_price") < 0,
        "missing_time": isnull("created_at"),
        "times_out_of_order": greatest(*out_of_order),
    }
