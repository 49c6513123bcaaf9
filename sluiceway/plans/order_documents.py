"""Order documents from nested JSON files: corrupt lines set aside, each order's lines as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.sources.json import split_json_lines

LINE = "struct<detail_id: bigint, product: string, price: double, qty: int>"
ORDER = f"order_id string, cust_id bigint, status string, place map<string, double>, lines array<{LINE}>"


def load_order_documents(spark: SparkSession, files: str, out: str) -> DataFrame:
    """One row per line of every order in ``files``, and one without line fields for an order that has none.

    Lines that aren't one JSON object are written unchanged below ``out``.  An order's
    place is null if any of its coordinates isn't a number.
    """
    orders, _ = split_json_lines(spark, files, ORDER, out)
    return orders.select("order_id", "cust_id", "status", "place", F.explode_outer("lines").alias("line")).select(
        "order_id", "cust_id", "status", "place", "line.detail_id", "line.product", "line.price", "line.qty")
