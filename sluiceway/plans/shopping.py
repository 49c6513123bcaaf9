"""What customers buy: products bought together, recommendations, the sales mart, the purchase funnel and campaign credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.functions import date_of_ms, normalized
from sluiceway.operators.geo import locate
from sluiceway.operators.joins import asof_changelog_join
from sluiceway.operators.scan import chunk_of, prefix_scan, running_max, time_chunk_ms
from sluiceway.session import scratch_path
from sluiceway.sources.tables import read_table

# Trimmed, lower-cased action in DuckDB.
_ACTION = r"lower(regexp_replace(action, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))"

# An order with more products is paired in parts, each on a task of its own.
PART_PRODUCTS = 1000
REGION_CELL_DEGREES = 0.5
CREDIT_DAYS_MS = 7 * 86_400_000
RECOMMENDED = 5


def pairs_within(items: DataFrame, group: str, item: str, part_items: int = PART_PRODUCTS) -> DataFrame:
    """(a, b) for every group of ``items`` (distinct rows of group, item) that holds both, a before b.

    In a large group each part of the items meets a copy of the whole group, so that
    no task pairs more than ``part_items`` items with the others.
    """
    sizes = items.groupBy(group).agg(F.ceil(F.count("*") / part_items).cast("int").alias("parts"))
    sized = items.join(sizes, group)
    first = sized.select(group, F.pmod(F.xxhash64(item), F.col("parts")).cast("int").alias("part"), F.col(item).alias("a"))
    second = sized.select(group, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col(item).alias("b"))
    return first.join(second, [group, "part"]).where(F.col("a") < F.col("b")).select("a", "b")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that hold two products together, and how many times as often as by chance."""
    items = read_table(spark, folder, "order_details").select("order_id", "product").distinct()
    together = pairs_within(items, "order_id", "product").groupBy("a", "b").agg(F.count("*").alias("orders"))
    held = items.groupBy("product").agg(F.count("*").alias("n"))
    total = items.agg(F.countDistinct("order_id").alias("total"))
    return (together.join(held.select(F.col("product").alias("a"), F.col("n").alias("n_a")), "a")
            .join(held.select(F.col("product").alias("b"), F.col("n").alias("n_b")), "b")
            # One row.
            .join(F.broadcast(total))
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders",
                    (F.col("orders").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product FROM order_details),
n AS (SELECT product, count(*) AS n FROM i GROUP BY 1)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM i) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product < b.product
JOIN n x ON x.product = a.product JOIN n y ON y.product = b.product GROUP BY 1, 2
"""


def recommend(items: DataFrame, bought: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """(cust_id, rank, product, score): up to ``most`` new products per customer, likeliest first.

    ``items`` has distinct (order_id, product), ``bought`` distinct (cust_id, product).  Two products
    are alike by the cosine of their orders; a score adds up the likeness to all that a customer bought.
    """
    held = items.groupBy("product").agg(F.count("*").alias("n"))
    together = pairs_within(items, "order_id", "product").groupBy("a", "b").agg(F.count("*").alias("orders"))
    alike = (together.join(held.select(F.col("product").alias("a"), F.col("n").alias("n_a")), "a")
             .join(held.select(F.col("product").alias("b"), F.col("n").alias("n_b")), "b")
             .select("a", "b", (F.col("orders") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("likeness")))
    both_ways = alike.select(F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("other")),
                                               F.struct(F.col("b").alias("product"), F.col("a").alias("other")))).alias("pair"), "likeness")
    scores = (bought.join(both_ways.select("pair.*", "likeness"), "product").groupBy("cust_id", F.col("other").alias("product"))
              .agg(F.round(F.sum("likeness"), 6).alias("score")).where("score > 0").join(bought, ["cust_id", "product"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("cust_id").orderBy(F.desc("score"), "product"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= most).select("cust_id", "rank", "product", "score")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five products for each customer who hasn't bought them, by what is bought together with theirs."""
    items = read_table(spark, folder, "order_details").select("order_id", "product").distinct()
    orders = read_table(spark, folder, "order_headers").select("order_id", "cust_id").distinct()
    return recommend(items, items.join(orders, "order_id").select("cust_id", "product").distinct())


PRODUCT_RECOMMENDATIONS_SQL = """
WITH i AS (SELECT DISTINCT order_id, product FROM order_details),
n AS (SELECT product, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT a.product AS a, b.product AS b, count(*) AS t FROM i a JOIN i b ON a.order_id = b.order_id AND a.product <> b.product GROUP BY 1, 2),
l AS (SELECT a, b, t / sqrt(x.n::DOUBLE * y.n) AS s FROM t JOIN n x ON x.product = a JOIN n y ON y.product = b),
h AS (SELECT DISTINCT cust_id, product FROM order_headers JOIN i USING (order_id)),
s AS (SELECT cust_id, b AS product, round(sum(s), 6) AS score FROM h JOIN l ON a = product GROUP BY 1, 2)
SELECT cust_id, CAST(row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, product) AS INTEGER) AS rank, product, score
FROM s ANTI JOIN h USING (cust_id, product) WHERE score > 0 QUALIFY rank <= 5
"""


def sales_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and revenue per day, province and category as named when sold; a table partitioned by day.

    Lines without an order are written apart.
    """
    path = scratch_path(spark, "sales_daily_mart")
    orders = (read_table(spark, folder, "order_headers").dropDuplicates(["order_id"])
              .select("order_id", date_of_ms(F.col("ts_ms")).alias("day"), "longitude", "latitude"))
    located = locate(orders, "longitude", "latitude", read_table(spark, folder, "regions"), REGION_CELL_DEGREES, ("province",))
    lines = read_table(spark, folder, "order_details").dropDuplicates(["detail_id"])
    # One pass finds each line's order or its lack of one.
    joined = lines.join(located.select("order_id", "day", "province", F.lit(True).alias("known")), "order_id", "left")
    joined.select(*lines.columns, "day", "province", F.coalesce("known", F.lit(False)).alias("known")) \
        .write.partitionBy("known").parquet(f"{path}/lines")
    sold = spark.read.parquet(f"{path}/lines")
    sold.where(~F.col("known").cast("boolean")).select(lines.columns).write.parquet(f"{path}/without_order")
    named = asof_changelog_join(sold.where(F.col("known").cast("boolean")), read_table(spark, folder, "category_changes"), "category_id",
                                "ts_ms", "ts_ms", "seq", "op", "name", out="category_name", chunk_ms=time_chunk_ms(spark))
    # Orders are first counted down to one row each, so that no task holds the ids of a busy day.
    per_order = named.groupBy("day", "province", "category_name", "order_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("price") * F.col("qty")).alias("revenue"))
    mart = per_order.groupBy("day", "province", "category_name").agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    mart.write.partitionBy("day").parquet(f"{path}/mart")
    return spark.read.schema(mart.schema).parquet(f"{path}/mart").select("day", "province", "category_name", "orders", "lines", "revenue")


SALES_DAILY_MART_SQL = """
WITH h AS (SELECT order_id, any_value(ts_ms) AS ts_ms, any_value(longitude) AS lon, any_value(latitude) AS lat FROM order_headers GROUP BY 1),
o AS (SELECT order_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS day,
        (SELECT province FROM regions b WHERE b.lon_min <= lon AND lon < b.lon_max AND b.lat_min <= lat AND lat < b.lat_max
         ORDER BY region_id LIMIT 1) AS province FROM h),
d AS (SELECT detail_id, any_value(order_id) AS order_id, any_value(ts_ms) AS ts_ms, any_value(category_id) AS category_id,
        any_value(price) AS price, any_value(qty) AS qty FROM order_details GROUP BY 1),
e AS (SELECT d.*, coalesce((SELECT {'name': CASE WHEN c.op = 'DELETE' THEN 'unknown' ELSE c.name END} FROM category_changes c
        WHERE c.category_id = d.category_id AND c.ts_ms <= d.ts_ms ORDER BY c.ts_ms DESC, c.seq DESC LIMIT 1), {'name': 'unknown'}) AS hit FROM d)
SELECT day, province, hit.name AS category_name, count(DISTINCT e.order_id) AS orders, count(*) AS lines,
       coalesce(sum(price * qty), 0.0) AS revenue FROM e JOIN o ON o.order_id = e.order_id GROUP BY 1, 2, 3
"""


def ordered_steps(events: DataFrame, keys: list[str], step: str, order: str, steps: list[str]) -> DataFrame:
    """Per key, how many of ``steps`` its events take one after the other: ``keys``, reached (1 or more).

    Each step keeps one row per key, the earliest event that completes it, and only that
    row meets the events of the next step.  So a busy key is reduced on every task.
    """
    done = events.where(F.col(step) == steps[0]).groupBy(*keys).agg(F.min(order).alias("__at"))
    reached = done.select(*keys, F.lit(1).alias("reached"))
    for k, name in enumerate(steps[1:], start=2):
        done = (events.where(F.col(step) == name).join(done, keys).where(F.col(order) > F.col("__at"))
                .groupBy(*keys).agg(F.min(order).alias("__at")))
        reached = reached.unionByName(done.select(*keys, F.lit(k).alias("reached")))
    return reached.groupBy(*keys).agg(F.max("reached").alias("reached"))


def daily_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users per day who viewed, then filled the cart, then paid, in that order."""
    events = read_table(spark, folder, "user_actions").select(
        "user_id", date_of_ms(F.col("ts_ms")).alias("day"), normalized("action").alias("action"), F.struct("ts_ms", "seq").alias("at"))
    users = ordered_steps(events, ["user_id", "day"], "action", "at", ["view", "cart", "pay"])
    reach = lambda k: F.count(F.when(F.col("reached") >= k, 1))
    return users.groupBy("day").agg(reach(1).alias("viewers"), reach(2).alias("carters"), reach(3).alias("buyers"))


DAILY_PURCHASE_FUNNEL_SQL = f"""
WITH a AS (SELECT user_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS day, {_ACTION} AS action, (ts_ms, seq) AS pos FROM user_actions),
v AS (SELECT user_id, day, min(pos) AS pos FROM a WHERE action = 'view' GROUP BY 1, 2),
c AS (SELECT a.user_id, a.day, min(a.pos) AS pos FROM a JOIN v ON v.user_id = a.user_id AND v.day = a.day AND a.pos > v.pos WHERE action = 'cart' GROUP BY 1, 2),
p AS (SELECT DISTINCT a.user_id, a.day FROM a JOIN c ON c.user_id = a.user_id AND c.day = a.day AND a.pos > c.pos WHERE action = 'pay')
SELECT v.day, count(*) AS viewers, count(c.user_id) AS carters, count(p.user_id) AS buyers
FROM v LEFT JOIN c ON c.user_id = v.user_id AND c.day = v.day LEFT JOIN p ON p.user_id = v.user_id AND p.day = v.day GROUP BY 1
"""


def campaign_payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, buyers and money per campaign, each payment credited to its user's last touch within seven days."""
    actions = read_table(spark, folder, "user_actions").dropDuplicates(["seq"]).select(
        "seq", "ts_ms", "user_id", "activity", "amount", F.coalesce(normalized("action") == "pay", F.lit(False)).alias("pays"))
    touch = F.when(~F.col("pays") & F.col("activity").isNotNull(), F.struct("ts_ms", "seq", "activity"))
    used = actions.where(F.col("pays") & F.col("amount").isNotNull() | touch.isNotNull())
    scanned = prefix_scan(used, ["user_id"], ["ts_ms", "seq"], chunk_of("ts_ms", time_chunk_ms(spark)), {"touch": running_max(touch)})
    recent = F.col("ts_ms") - F.col("touch.ts_ms") <= CREDIT_DAYS_MS
    credited = scanned.where("pays").select(F.when(recent, F.col("touch.activity")).alias("activity"), "user_id", "amount")
    # One row per buyer first, so that a popular campaign's buyers are never listed in one task.
    buyers = credited.groupBy("activity", "user_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    return buyers.groupBy("activity").agg(F.sum("payments").alias("payments"), F.count("*").alias("users"), F.sum("amount").alias("amount"))


CAMPAIGN_PAYMENT_ATTRIBUTION_SQL = f"""
WITH a AS (SELECT seq, any_value(ts_ms) AS ts_ms, any_value(user_id) AS user_id, any_value(activity) AS activity, any_value(amount) AS amount,
             coalesce(any_value({_ACTION}) = 'pay', false) AS pays FROM user_actions GROUP BY 1),
p AS (SELECT a.*, (SELECT {{'activity': t.activity, 'ts_ms': t.ts_ms}} FROM a t WHERE t.user_id = a.user_id AND NOT t.pays AND t.activity IS NOT NULL
        AND (t.ts_ms < a.ts_ms OR t.ts_ms = a.ts_ms AND t.seq < a.seq) ORDER BY t.ts_ms DESC, t.seq DESC LIMIT 1) AS hit
      FROM a WHERE pays AND amount IS NOT NULL)
SELECT CASE WHEN ts_ms - hit.ts_ms <= 604800000 THEN hit.activity END AS activity, count(*) AS payments, count(DISTINCT user_id) AS users,
       sum(amount) AS amount FROM p GROUP BY 1
"""
