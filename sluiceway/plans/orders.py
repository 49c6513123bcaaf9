"""Jobs over the order streams: ``order_headers``, ``order_details`` and ``category_changes``.

Stream joins (interval, window and as-of) are written once for batch and stream
frames; these jobs compute the final result over the whole tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.operators.joins import asof_changelog_join, interval_join, window_join
from sluiceway.operators.layout import sorted_groups
from sluiceway.operators.scan import chunk_of, prefix_scan, running_sum, time_chunk_ms
from sluiceway.operators.windows import time_windows
from sluiceway.session import reliable_checkpoint, scratch_path
from sluiceway.sources.tables import read_table


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_headers")


def _details(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_details")


def order_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each detail with the headers of its order within one second around it."""
    d = _details(spark, folder).select("detail_id", "order_id", F.col("ts_ms").alias("detail_ts_ms"),
                                       "category_id", "price", "qty")
    h = _headers(spark, folder).select("order_id", F.col("ts_ms").alias("header_ts_ms"), "status", "total")
    j = interval_join(d, h, "order_id", "detail_ts_ms", "header_ts_ms", -1000, 1000)
    return j.select("detail_id", "order_id", "detail_ts_ms", "header_ts_ms", "category_id", "price", "qty",
                    "status", "total")


ORDER_INTERVAL_JOIN_SQL = """
SELECT d.detail_id, d.order_id, d.ts_ms AS detail_ts_ms, h.ts_ms AS header_ts_ms, d.category_id, d.price, d.qty,
       h.status, h.total
FROM order_details d JOIN order_headers h
  ON d.order_id = h.order_id AND h.ts_ms >= d.ts_ms - 1000 AND h.ts_ms < d.ts_ms + 1000
"""


def order_window_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each detail with the headers of its order in the same 5-second window, or one null row."""
    d = _details(spark, folder).select("detail_id", "order_id", "ts_ms", "category_id", "price", "qty")
    h = _headers(spark, folder).select("order_id", F.col("ts_ms").alias("h_ts"), "status",
                                       F.lit(True).alias("matched"))
    j = window_join(d, h, "order_id", "ts_ms", "h_ts", 5000, "left")
    return j.select("detail_id", "order_id", "window_start_ms", "category_id", "price", "qty", "status",
                    F.coalesce("matched", F.lit(False)).alias("matched"))


ORDER_WINDOW_LEFT_JOIN_SQL = """
WITH d AS (SELECT *, CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS w FROM order_details),
h AS (SELECT *, CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS w FROM order_headers)
SELECT d.detail_id, d.order_id, d.w AS window_start_ms, d.category_id, d.price, d.qty, h.status,
       h.order_id IS NOT NULL AS matched
FROM d LEFT JOIN h ON d.order_id = h.order_id AND d.w = h.w
"""


def order_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a detail and a header of the same order in the same 10-second window."""
    d = _details(spark, folder).select("detail_id", "order_id", "ts_ms", "price", "qty")
    h = _headers(spark, folder).select("order_id", F.col("ts_ms").alias("header_ts_ms"), "total", "status")
    j = window_join(d, h, "order_id", "ts_ms", "header_ts_ms", 10_000, "inner")
    return j.select("order_id", "window_start_ms", "detail_id", "header_ts_ms", "price", "qty", "total", "status")


ORDER_WINDOW_JOIN_SQL = """
WITH d AS (SELECT *, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS w FROM order_details),
h AS (SELECT *, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS w FROM order_headers)
SELECT d.order_id, d.w AS window_start_ms, d.detail_id, h.ts_ms AS header_ts_ms, d.price, d.qty, h.total, h.status
FROM d JOIN h ON d.order_id = h.order_id AND d.w = h.w
"""


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    changes = read_table(spark, folder, "category_changes")
    facts = _details(spark, folder).select("detail_id", "ts_ms", "category_id", "price", "qty")
    return asof_changelog_join(facts, changes, "category_id", "ts_ms", "ts_ms", "seq", "op", "name",
                               default="unknown", out="category_name", chunk_ms=time_chunk_ms(spark))


def category_asof_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each order detail with its category's name as it stood at the detail's time."""
    return _enriched(spark, folder).select("detail_id", "ts_ms", "category_id", "category_name")


_ASOF = """
WITH c AS (SELECT * FROM category_changes),
m AS (SELECT d.detail_id, d.ts_ms, d.category_id, d.price, d.qty,
        (SELECT CASE WHEN c.op = 'DELETE' THEN 'unknown' ELSE c.name END FROM c
         WHERE c.category_id = d.category_id AND c.ts_ms <= d.ts_ms ORDER BY c.ts_ms DESC, c.seq DESC LIMIT 1) AS nm,
        EXISTS (SELECT 1 FROM c WHERE c.category_id = d.category_id AND c.ts_ms <= d.ts_ms) AS known
      FROM order_details d),
e AS (SELECT detail_id, ts_ms, category_id, price, qty, CASE WHEN known THEN nm ELSE 'unknown' END AS category_name FROM m)
"""

CATEGORY_ASOF_ENRICH_SQL = _ASOF + "SELECT detail_id, ts_ms, category_id, category_name FROM e"


def category_revenue_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per category name as it stood when each line was sold."""
    return (_enriched(spark, folder)
            .groupBy("category_id", "category_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.col("price") * F.col("qty")), F.lit(0.0)).alias("revenue")))


CATEGORY_REVENUE_ASOF_SQL = _ASOF + """
SELECT category_id, category_name, count(*) AS lines, coalesce(sum(price * qty), 0.0) AS revenue FROM e GROUP BY 1, 2
"""


def order_lines_secondary_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line, by order ascending and price descending, written in that order."""
    rows = _details(spark, folder).select("order_id", "detail_id", "product", "price")
    order = [F.col("price").desc(), F.col("detail_id").asc()]
    grouped = sorted_groups(rows, "order_id", order)
    # Range partitioning on order_id already clusters each order, so the
    # numbering window adds no shuffle.
    numbered = grouped.withColumn(
        "position", F.row_number().over(Window.partitionBy("order_id").orderBy(*order)).cast("int"))
    out = numbered.sortWithinPartitions("order_id", "position").select(
        "order_id", "position", "detail_id", "product", "price")
    path = scratch_path(spark, "order_lines_secondary_sort")
    out.write.parquet(path)
    return spark.read.parquet(path)


ORDER_LINES_SECONDARY_SORT_SQL = """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY price DESC, detail_id ASC) AS INTEGER) AS position,
       detail_id, product, price
FROM order_details
"""


def customer_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its customer's running total up to its time (ties share a total)."""
    rows = _headers(spark, folder).select("order_id", "cust_id", "ts_ms", "total")
    out = prefix_scan(rows, ["cust_id"], ["ts_ms"], chunk_of("ts_ms", time_chunk_ms(spark)),
                      {"running_total": running_sum(F.col("total"))}, frame="range")
    return out.select("order_id", "cust_id", "ts_ms", "total", "running_total")


CUSTOMER_RUNNING_TOTALS_SQL = """
SELECT order_id, cust_id, ts_ms, total,
  sum(total) OVER (PARTITION BY cust_id ORDER BY ts_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM order_headers
"""


def order_total_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, maximum and sum of all order totals."""
    return _headers(spark, folder).agg(
        F.count(F.lit(1)).alias("orders"), F.min("total").alias("min_total"),
        F.max("total").alias("max_total"), F.sum("total").alias("sum_total"))


ORDER_TOTAL_STATS_SQL = """
SELECT count(*) AS orders, min(total) AS min_total, max(total) AS max_total, sum(total) AS sum_total FROM order_headers
"""

BIG_SPENDER_THRESHOLD = 1000.0


def big_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose order totals add up to at least the threshold."""
    spend = _headers(spark, folder).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spend"))
    return spend.where(F.col("spend") >= BIG_SPENDER_THRESHOLD)


BIG_SPENDERS_SQL = """
SELECT cust_id, count(*) AS orders, sum(total) AS spend FROM order_headers GROUP BY cust_id HAVING sum(total) >= 1000.0
"""


def order_event_union(spark: SparkSession, folder: str) -> DataFrame:
    """Headers and details mapped to one event shape and merged."""
    h = _headers(spark, folder).select("order_id", "ts_ms", F.lit("header").alias("kind"),
                                       F.col("total").alias("amount"), F.col("status").alias("item"))
    d = _details(spark, folder).select("order_id", "ts_ms", F.lit("detail").alias("kind"),
                                       (F.col("price") * F.col("qty")).alias("amount"),
                                       F.col("product").alias("item"))
    return h.unionByName(d)


ORDER_EVENT_UNION_SQL = """
SELECT order_id, ts_ms, 'header' AS kind, total AS amount, status AS item FROM order_headers
UNION ALL
SELECT order_id, ts_ms, 'detail' AS kind, price * qty AS amount, product AS item FROM order_details
"""


def order_tumbling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per category and 5-second event-time window."""
    rows = _details(spark, folder).select("category_id", "ts_ms", (F.col("price") * F.col("qty")).alias("rev"))
    out = time_windows(rows, ["category_id"], "ts_ms", 5000, None,
                       [F.count(F.lit(1)).alias("lines"), F.sum("rev").alias("revenue")])
    return out.select("category_id", "window_start_ms", "lines",
                      F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


ORDER_TUMBLING_REVENUE_SQL = """
SELECT category_id, CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS window_start_ms, count(*) AS lines,
       coalesce(sum(price * qty), 0.0) AS revenue
FROM order_details GROUP BY 1, 2
"""


def catalog_order_detail_counts(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Lines per order through the catalog: headers saved as a table, details as a view.

    Creates the database if missing, saves the headers table, lists and describes
    the catalog, runs the join in SQL, materialises the result with a reliable
    checkpoint, then drops the table and the database.
    """
    # A database of its own per run, so concurrent runs never share tables.
    database = database or f"shop_orders_{uuid.uuid4().hex[:12]}"
    table = f"{database}.order_headers"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    try:
        _headers(spark, folder).write.saveAsTable(table)
        view = f"{database}_details"
        _details(spark, folder).createOrReplaceTempView(view)
        spark.catalog.listTables(database)
        spark.sql(f"DESCRIBE TABLE {table}").collect()
        counts = spark.sql(f"""
            SELECT h.order_id, h.cust_id, h.status, d.lines
            FROM {table} h
            JOIN (SELECT order_id, count(*) AS lines FROM {view} GROUP BY order_id) d ON h.order_id = d.order_id
        """)
        result = reliable_checkpoint(counts)
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return result


CATALOG_ORDER_DETAIL_COUNTS_SQL = """
SELECT h.order_id, h.cust_id, h.status, d.lines
FROM order_headers h JOIN (SELECT order_id, count(*) AS lines FROM order_details GROUP BY order_id) d
  ON h.order_id = d.order_id
"""
