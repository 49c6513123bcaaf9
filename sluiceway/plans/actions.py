"""Jobs over ``user_actions``, the decoded user behaviour stream.

Every job takes ``(spark, folder)`` where ``folder`` holds ``user_actions.parquet``
and returns a DataFrame.  Actions are compared trimmed and lower-cased.  Per-user
running values use the chunked prefix scan so the heaviest user is spread over
many tasks.  The ``*_SQL`` constants state each result in DuckDB SQL over a view
named ``user_actions``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import date_of_ms, normalized, split_drop_trailing
from sluiceway.operators.scan import (
    chained_scan,
    chunk_of,
    last_values,
    prefix_scan,
    running_count,
    running_max,
    running_min,
    running_sum,
    seq_chunk_size,
    time_chunk_ms,
)
from sluiceway.operators.sequences import assign_sessions, consecutive_days
from sluiceway.operators.windows import (
    count_windows,
    flag_late,
    running_top_n_per_period,
    sliding_count_windows,
    time_windows,
)
from sluiceway.session import scratch_path
from sluiceway.sinks.files import write_split
from sluiceway.sources.tables import read_table

# Trimmed, lower-cased action in DuckDB (white space as in Java: space, \t, \n, \v, \f, \r).
_ACTION = r"lower(regexp_replace(action, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))"


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_actions")


def _seq_chunk(spark: SparkSession) -> F.Column:
    return chunk_of("seq", seq_chunk_size(spark))


# --- streaks and totals -----------------------------------------------------------

def consecutive_login_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's runs of three or more consecutive UTC days with a login."""
    logins = (_actions(spark, folder)
              .where(normalized("action") == "login")
              .select("user_id", date_of_ms(F.col("ts_ms")).alias("day")))
    return consecutive_days(logins, "user_id", "day", 3).select("user_id", "start_date", "end_date", "days")


CONSECUTIVE_LOGIN_DAYS_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS day
  FROM user_actions WHERE {_ACTION} = 'login'),
r AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS g FROM d)
SELECT user_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM r GROUP BY user_id, g HAVING count(*) >= 3
"""


def top_buyer(spark: SparkSession, folder: str) -> DataFrame:
    """The one user whose payments sum to the most (smallest user_id on ties)."""
    pays = _actions(spark, folder).where((normalized("action") == "pay") & F.col("amount").isNotNull())
    totals = pays.groupBy("user_id").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments"))
    return totals.orderBy(F.col("total").desc(), F.col("user_id").asc()).limit(1)


TOP_BUYER_SQL = f"""
SELECT user_id, sum(amount) AS total, count(*) AS payments FROM user_actions
WHERE {_ACTION} = 'pay' AND amount IS NOT NULL
GROUP BY user_id ORDER BY total DESC, user_id ASC LIMIT 1
"""


def action_counts_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """How often each user performed each (normalised) action; null actions form a group."""
    return (_actions(spark, folder)
            .groupBy("user_id", normalized("action").alias("action"))
            .agg(F.count(F.lit(1)).alias("events")))


ACTION_COUNTS_BY_USER_SQL = f"""
SELECT user_id, {_ACTION} AS action, count(*) AS events FROM user_actions GROUP BY 1, 2
"""


def page_path_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per '/'-separated piece of each page path (trailing empty pieces dropped)."""
    pages = _actions(spark, folder).where(F.col("page").isNotNull())
    return pages.select("seq", F.posexplode(split_drop_trailing("page", "/")).alias("position", "segment"))


PAGE_PATH_SEGMENTS_SQL = """
WITH s AS (
  SELECT seq, CASE WHEN strpos(page, '/') = 0 THEN [page]
                   WHEN regexp_replace(page, '/+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(page, '/+$', ''), '/') END AS parts
  FROM user_actions WHERE page IS NOT NULL)
SELECT seq, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position, unnest(parts) AS segment FROM s
"""


# --- count windows ---------------------------------------------------------------

def user_count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, one aggregate per five actions in arrival order; incomplete tails dropped."""
    out = count_windows(_actions(spark, folder), ["user_id"], "seq", 5, [F.sum("amount").alias("amount")],
                        seq_chunk_size(spark))
    return out.select("user_id", "window_no", "first_seq", "last_seq", "amount")


USER_COUNT_WINDOWS_SQL = """
WITH n AS (SELECT user_id, seq, amount, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM user_actions),
w AS (SELECT user_id, (rn - 1) // 5 + 1 AS window_no, count(*) AS c, min(seq) AS first_seq, max(seq) AS last_seq,
             sum(amount) AS amount FROM n GROUP BY 1, 2)
SELECT user_id, window_no, first_seq, last_seq, amount FROM w WHERE c = 5
"""


def count_windows_all(spark: SparkSession, folder: str) -> DataFrame:
    """The sum of every five consecutive rows of the whole stream in arrival order."""
    out = count_windows(_actions(spark, folder), [], "seq", 5,
                        [F.countDistinct("user_id").alias("users"), F.sum("amount").alias("amount")],
                        seq_chunk_size(spark))
    return out.select("window_no", "first_seq", "last_seq", "users", "amount")


COUNT_WINDOWS_ALL_SQL = """
WITH n AS (SELECT user_id, seq, amount, row_number() OVER (ORDER BY seq) AS rn FROM user_actions),
w AS (SELECT (rn - 1) // 5 + 1 AS window_no, count(*) AS c, min(seq) AS first_seq, max(seq) AS last_seq,
             count(DISTINCT user_id) AS users, sum(amount) AS amount FROM n GROUP BY 1)
SELECT window_no, first_seq, last_seq, users, amount FROM w WHERE c = 5
"""


def user_sliding_count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """At every second action of a user, an aggregate of that user's last four actions."""
    out = sliding_count_windows(_actions(spark, folder), ["user_id"], "seq", 4, 2,
                                [F.sum("amount").alias("amount")], seq_chunk_size(spark))
    return out.select("user_id", "end_row", "first_seq", "last_seq", "events", "amount")


USER_SLIDING_COUNT_WINDOWS_SQL = """
WITH n AS (SELECT user_id, seq, amount, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM user_actions),
e AS (SELECT user_id, rn AS end_row FROM n WHERE rn % 2 = 0)
SELECT e.user_id, e.end_row, min(n.seq) AS first_seq, max(n.seq) AS last_seq, count(*) AS events, sum(n.amount) AS amount
FROM e JOIN n ON n.user_id = e.user_id AND n.rn BETWEEN greatest(1, e.end_row - 3) AND e.end_row
GROUP BY e.user_id, e.end_row
"""


def late_action_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag actions whose 5-second window had closed when they arrived (arrival = seq), and write both kinds apart."""
    flagged = flag_late(_actions(spark, folder).select("seq", "ts_ms", "action"), "seq", "ts_ms", 5000,
                        seq_chunk_size(spark))
    named = (flagged.where(F.col("action").isNotNull())
             .select("seq", "ts_ms", normalized("action").alias("action"), "window_start_ms", "late"))
    path = scratch_path(spark, "late_action_split")
    # Late rows are the side output; the others are counted per action and window.
    write_split(named, f"{path}/rows", "late")
    split = spark.read.parquet(f"{path}/rows").withColumn("late", F.col("late").cast("boolean"))
    (split.where(~F.col("late")).groupBy("action", "window_start_ms").agg(F.count(F.lit(1)).alias("rows"))
     .write.parquet(f"{path}/on_time_counts"))
    return split.select("seq", "ts_ms", "action", "window_start_ms", "late")


LATE_ACTION_SPLIT_SQL = f"""
WITH h AS (SELECT seq, ts_ms, action,
  max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM user_actions)
SELECT seq, ts_ms, {_ACTION} AS action, CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS window_start_ms,
       coalesce(CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 + 5000 <= high, false) AS late
FROM h WHERE action IS NOT NULL
"""


# --- running values per key (one output row per input row) ---------------------------

def user_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """After every action: the user's number of actions and amount so far."""
    out = prefix_scan(_actions(spark, folder).select("seq", "user_id", "amount"), ["user_id"], ["seq"],
                      _seq_chunk(spark), {"events": running_count(), "run_amount": running_sum(F.col("amount"))})
    return out.select("seq", "user_id", "events", F.coalesce("run_amount", F.lit(0.0)).alias("amount"))


USER_RUNNING_TOTALS_SQL = """
SELECT seq, user_id,
  count(*) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS events,
  coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING), 0.0) AS amount
FROM user_actions
"""


def user_running_max_amount(spark: SparkSession, folder: str) -> DataFrame:
    """After every action: the largest amount so far, carried on the user's first row."""
    rows = _actions(spark, folder).select("seq", "user_id", "ts_ms", "action", "amount")
    first = F.struct(F.col("seq").alias("s"), F.col("ts_ms").alias("t"), F.col("action").alias("a"))
    out = prefix_scan(rows, ["user_id"], ["seq"], _seq_chunk(spark),
                      {"max_amount": running_max(F.col("amount")), "__first": running_min(first)})
    return out.select("seq", "user_id", F.col("__first.s").alias("first_seq"),
                      F.col("__first.t").alias("first_ts_ms"), F.col("__first.a").alias("first_action"),
                      "max_amount")


USER_RUNNING_MAX_AMOUNT_SQL = """
SELECT seq, user_id,
  first_value(seq) OVER w AS first_seq, first_value(ts_ms) OVER w AS first_ts_ms,
  first_value(action) OVER w AS first_action, max(amount) OVER w AS max_amount
FROM user_actions WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def user_running_max_row(spark: SparkSession, folder: str) -> DataFrame:
    """After every action: the whole row with the largest amount so far (smallest seq on ties)."""
    rows = _actions(spark, folder).select("seq", "user_id", "ts_ms", "action", "amount")
    best = F.when(F.col("amount").isNotNull(), F.struct(
        F.col("amount").alias("m"), (-F.col("seq")).alias("ns"), F.col("ts_ms").alias("t"),
        F.col("action").alias("a")))
    out = prefix_scan(rows, ["user_id"], ["seq"], _seq_chunk(spark), {"__best": running_max(best)})
    return out.select("seq", "user_id", (-F.col("__best.ns")).alias("max_seq"),
                      F.col("__best.t").alias("max_ts_ms"), F.col("__best.a").alias("max_action"),
                      F.col("__best.m").alias("max_amount"))


USER_RUNNING_MAX_ROW_SQL = """
WITH b AS (SELECT seq, user_id,
  max(CASE WHEN amount IS NOT NULL THEN {'m': amount, 'ns': -seq, 't': ts_ms, 'a': action} END)
    OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
  FROM user_actions)
SELECT seq, user_id, -best.ns AS max_seq, best.t AS max_ts_ms, best.a AS max_action, best.m AS max_amount FROM b
"""


def campaign_running_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """After every event: distinct users and events so far per (campaign, action).

    A user counts from the first copy of its first row.  First rows come from a
    grouped minimum (pre-aggregated, so a heavy user does not skew it) and enter
    the scan as marker rows ordered just before the facts of the same seq.
    """
    rows = (_actions(spark, folder)
            .where(F.col("activity").isNotNull() & F.col("action").isNotNull())
            .select("seq", "activity", normalized("action").alias("action"), "user_id"))
    firsts = (rows.groupBy("activity", "action", "user_id").agg(F.min("seq").alias("seq"))
              .withColumn("__fact", F.lit(0)))
    tagged = rows.withColumn("__fact", F.lit(1)).unionByName(firsts)
    out = prefix_scan(tagged, ["activity", "action"], ["seq", "__fact"], _seq_chunk(spark),
                      {"users": running_sum(1 - F.col("__fact")), "events": running_sum(F.col("__fact"))})
    return (out.where(F.col("__fact") == 1)
            .select("seq", "activity", "action", "user_id", F.col("users").cast("bigint").alias("users"),
                    F.col("events").cast("bigint").alias("events")))


CAMPAIGN_RUNNING_VISITORS_SQL = f"""
WITH r AS (SELECT seq, activity, {_ACTION} AS action, user_id FROM user_actions
           WHERE activity IS NOT NULL AND action IS NOT NULL),
f AS (SELECT activity, action, user_id, min(seq) AS first_seq FROM r GROUP BY 1, 2, 3),
u AS (SELECT r.*, count(*) OVER (PARTITION BY activity, action ORDER BY seq ROWS UNBOUNDED PRECEDING) AS events FROM r)
SELECT u.seq, u.activity, u.action, u.user_id,
  (SELECT count(*) FROM f WHERE f.activity = u.activity AND f.action = u.action AND f.first_seq <= u.seq) AS users,
  u.events
FROM u
"""


def campaign_visitor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final exact distinct users and events per (campaign, action)."""
    rows = (_actions(spark, folder)
            .where(F.col("activity").isNotNull() & F.col("action").isNotNull())
            .select("activity", normalized("action").alias("action"), "user_id"))
    return rows.groupBy("activity", "action").agg(F.countDistinct("user_id").alias("users"),
                                                  F.count(F.lit(1)).alias("events"))


CAMPAIGN_VISITOR_TOTALS_SQL = f"""
SELECT activity, {_ACTION} AS action, count(DISTINCT user_id) AS users, count(*) AS events
FROM user_actions WHERE activity IS NOT NULL AND action IS NOT NULL GROUP BY 1, 2
"""


def user_recent_actions(spark: SparkSession, folder: str) -> DataFrame:
    """After every action: the user's last five actions, oldest first."""
    rows = (_actions(spark, folder).where(F.col("action").isNotNull())
            .select("seq", "user_id", normalized("action").alias("action")))
    out = prefix_scan(rows, ["user_id"], ["seq"], _seq_chunk(spark), {"recent": last_values(F.col("action"), 5)})
    return out.select("seq", "user_id", "recent")


USER_RECENT_ACTIONS_SQL = f"""
SELECT seq, user_id,
  list({_ACTION}) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent
FROM user_actions WHERE action IS NOT NULL
"""


def user_expiring_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running action count per user that restarts after 60 s or more of idle time."""
    rows = _actions(spark, folder).select("seq", "user_id", "ts_ms")
    prev = F.struct(F.col("seq").alias("s"), F.col("ts_ms").alias("t"))

    def mark_restarts(scanned: DataFrame) -> DataFrame:
        rn = F.col("__before") + 1
        restart = F.col("__prev").isNull() | (F.col("ts_ms") - F.col("__prev.t") >= 60000)
        return scanned.select("*", rn.alias("__rn"), F.when(restart, rn).alias("__mark"))

    out = chained_scan(rows, ["user_id"], ["seq"], _seq_chunk(spark),
                       {"__prev": running_max(prev), "__before": running_count()}, mark_restarts,
                       {"__last_restart": running_max(F.col("__mark"))})
    return out.select("seq", "user_id", "ts_ms",
                      (F.col("__rn") - F.col("__last_restart") + 1).cast("bigint").alias("count"))


USER_EXPIRING_COUNT_SQL = """
WITH p AS (SELECT seq, user_id, ts_ms,
  lag(ts_ms) OVER (PARTITION BY user_id ORDER BY seq) AS prev_ts,
  row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM user_actions),
m AS (SELECT *, max(CASE WHEN prev_ts IS NULL OR ts_ms - prev_ts >= 60000 THEN rn END)
  OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS last_restart FROM p)
SELECT seq, user_id, ts_ms, rn - last_restart + 1 AS count FROM m
"""


def city_running_income(spark: SparkSession, folder: str) -> DataFrame:
    """After each payment: the running income of the touched (province, city)."""
    pays = (_actions(spark, folder)
            .where((normalized("action") == "pay") & F.col("amount").isNotNull()
                   & F.col("province").isNotNull() & F.col("city").isNotNull())
            .select("seq", "province", "city", "amount"))
    out = prefix_scan(pays, ["province", "city"], ["seq"], _seq_chunk(spark),
                      {"city_total": running_sum(F.col("amount"))})
    return out.select("seq", "province", "city", "amount", "city_total")


CITY_RUNNING_INCOME_SQL = f"""
SELECT seq, province, city, amount,
  sum(amount) OVER (PARTITION BY province, city ORDER BY seq ROWS UNBOUNDED PRECEDING) AS city_total
FROM user_actions
WHERE {_ACTION} = 'pay' AND amount IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL
"""


# --- event-time periods and windows ----------------------------------------------

def user_period_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and amount per user and 10-second event-time period."""
    rows = _actions(spark, folder).select("user_id", "ts_ms", "amount")
    out = time_windows(rows, ["user_id"], "ts_ms", 10_000, None,
                       [F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")])
    return out.select("user_id", F.col("window_start_ms").alias("period_start_ms"), "events",
                      F.coalesce("amount", F.lit(0.0)).alias("amount"))


USER_PERIOD_SUMS_SQL = """
SELECT user_id, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS period_start_ms, count(*) AS events,
       coalesce(sum(amount), 0.0) AS amount
FROM user_actions GROUP BY 1, 2
"""


def _typed_actions(spark: SparkSession, folder: str) -> DataFrame:
    return (_actions(spark, folder).where(F.col("action").isNotNull())
            .select("seq", "user_id", "ts_ms", "amount", normalized("action").alias("action")))


def action_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and amount per action type and 5-second event-time window."""
    return time_windows(_typed_actions(spark, folder), ["action"], "ts_ms", 5000, None,
                        [F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")])


ACTION_TUMBLING_COUNTS_SQL = f"""
SELECT {_ACTION} AS action, CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS window_start_ms,
       CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 + 5000 AS window_end_ms,
       count(*) AS events, sum(amount) AS amount
FROM user_actions WHERE action IS NOT NULL GROUP BY 1, 2, 3
"""


def tumbling_amount_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amount of all actions per 5-second event-time window."""
    rows = _actions(spark, folder).select("ts_ms", "amount")
    return time_windows(rows, [], "ts_ms", 5000, None,
                        [F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")])


TUMBLING_AMOUNT_ALL_SQL = """
SELECT CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS window_start_ms,
       CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 + 5000 AS window_end_ms,
       count(*) AS events, sum(amount) AS amount
FROM user_actions GROUP BY 1, 2
"""


def action_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and amount per action type in 10-second windows sliding every 8 seconds."""
    return time_windows(_typed_actions(spark, folder), ["action"], "ts_ms", 10_000, 8000,
                        [F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")])


_SLIDES = """
WITH s AS (SELECT *, k * 8000 AS window_start_ms FROM user_actions,
  range(CAST(floor((ts_ms - 10000) / 8000.0) AS BIGINT) + 1, CAST(floor(ts_ms / 8000.0) AS BIGINT) + 1) t(k))
"""

ACTION_SLIDING_COUNTS_SQL = _SLIDES + f"""
SELECT {_ACTION} AS action, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       count(*) AS events, sum(amount) AS amount
FROM s WHERE action IS NOT NULL GROUP BY 1, 2, 3
"""


def sliding_amount_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amount of all actions in 10-second windows sliding every 8 seconds."""
    rows = _actions(spark, folder).select("ts_ms", "amount")
    return time_windows(rows, [], "ts_ms", 10_000, 8000,
                        [F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")])


SLIDING_AMOUNT_ALL_SQL = _SLIDES + """
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS events, sum(amount) AS amount
FROM s GROUP BY 1, 2
"""


# --- sessions ------------------------------------------------------------------------

def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user event-time sessions closed by more than 5 seconds of inactivity."""
    rows = _actions(spark, folder).select("user_id", "ts_ms", "amount")
    s = assign_sessions(rows, ["user_id"], "ts_ms", 5000, time_chunk_ms(spark))
    return (s.groupBy("user_id", F.col("session_start").alias("session_start_ms"))
            .agg(F.max("session_reach").alias("session_end_ms"), F.count(F.lit(1)).alias("events"),
                 F.sum("amount").alias("amount")))


_SESSION_FLAGS = """
WITH o AS (SELECT *, lag(ts_ms) OVER w AS prev, row_number() OVER w AS rn FROM user_actions
           WINDOW w AS (PARTITION BY {part} ORDER BY ts_ms)),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 5000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY {part} ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid FROM o)
"""

USER_SESSIONS_SQL = _SESSION_FLAGS.format(part="user_id") + """
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 5000 AS session_end_ms, count(*) AS events,
       sum(amount) AS amount
FROM g GROUP BY user_id, sid
"""


def global_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions over the whole stream, split by more than 5 seconds of silence."""
    rows = _actions(spark, folder).select("user_id", "ts_ms", "amount")
    # With no key, a chunk holds every user's rows of its time span, so the
    # unkeyed scan uses chunks 60 times finer (one second by default).
    s = assign_sessions(rows, [], "ts_ms", 5000, max(1000, time_chunk_ms(spark) // 60))
    return (s.groupBy(F.col("session_start").alias("session_start_ms"))
            .agg(F.max("session_reach").alias("session_end_ms"), F.count(F.lit(1)).alias("events"),
                 F.countDistinct("user_id").alias("users"), F.sum("amount").alias("amount")))


GLOBAL_SESSIONS_SQL = _SESSION_FLAGS.format(part="1") + """
SELECT min(ts_ms) AS session_start_ms, max(ts_ms) + 5000 AS session_end_ms, count(*) AS events,
       count(DISTINCT user_id) AS users, sum(amount) AS amount
FROM g GROUP BY sid
"""

# Inactivity gap per action type, in milliseconds; any other or null action uses the default.
SESSION_GAP_MS = {"view": 5000, "pay": 30000}
DEFAULT_SESSION_GAP_MS = 10000


def action_dynamic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions whose inactivity gap is set by each row's action type."""
    rows = _actions(spark, folder).select("user_id", "ts_ms", normalized("action").alias("action"))
    gap = F.lit(DEFAULT_SESSION_GAP_MS)
    for name, ms in SESSION_GAP_MS.items():
        gap = F.when(F.col("action") == name, F.lit(ms)).otherwise(gap)
    s = assign_sessions(rows, ["user_id"], "ts_ms", gap.cast("bigint"), time_chunk_ms(spark))
    return (s.groupBy("user_id", F.col("session_start").alias("session_start_ms"))
            .agg(F.max("session_reach").alias("session_end_ms"), F.count(F.lit(1)).alias("events")))


ACTION_DYNAMIC_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, ts_ms, ts_ms + CASE {_ACTION} WHEN 'view' THEN 5000 WHEN 'pay' THEN 30000 ELSE 10000 END AS reach
           FROM user_actions),
o AS (SELECT *, max(reach) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
             row_number() OVER w AS rn FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms)),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms > prev THEN 1 ELSE 0 END)
  OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(ts_ms) AS session_start_ms, max(reach) AS session_end_ms, count(*) AS events
FROM g GROUP BY user_id, sid
"""


# --- per-window top values and buffered windows ----------------------------------------

def action_window_top_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest amounts per action type and 5-second window (seq breaks ties)."""
    from pyspark.sql import Window
    rows = (_typed_actions(spark, folder).where(F.col("amount").isNotNull())
            .withColumn("window_start_ms", (F.floor(F.col("ts_ms") / 5000) * 5000).cast("bigint")))
    w = Window.partitionBy("action", "window_start_ms").orderBy(F.col("amount").desc(), F.col("seq").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return ranked.select("action", "window_start_ms", F.col("rank").cast("int"), "amount", "seq")


ACTION_WINDOW_TOP_AMOUNTS_SQL = f"""
WITH r AS (SELECT {_ACTION} AS action, CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS window_start_ms, amount, seq
           FROM user_actions WHERE action IS NOT NULL AND amount IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY action, window_start_ms ORDER BY amount DESC, seq ASC) AS rank FROM r)
SELECT action, window_start_ms, CAST(rank AS INTEGER) AS rank, amount, seq FROM k WHERE rank <= 3
"""


def action_window_totals_buffered(spark: SparkSession, folder: str) -> DataFrame:
    """Per action and 5-second window: rows, sorted distinct users and amount.

    The window's rows are reduced by mergeable aggregates (count, distinct set,
    sum), which give the same totals as handing the whole window to one function
    but are combined on the map side instead of buffered in one task.
    """
    out = time_windows(_typed_actions(spark, folder), ["action"], "ts_ms", 5000, None,
                       [F.count(F.lit(1)).alias("events"),
                        F.sort_array(F.collect_set("user_id")).alias("users"),
                        F.sum("amount").alias("amount")])
    return out.select("action", "window_start_ms", "events", "users", "amount")


ACTION_WINDOW_TOTALS_BUFFERED_SQL = f"""
SELECT {_ACTION} AS action, CAST(floor(ts_ms / 5000.0) AS BIGINT) * 5000 AS window_start_ms, count(*) AS events,
       list_sort(list(DISTINCT user_id)) AS users, sum(amount) AS amount
FROM user_actions WHERE action IS NOT NULL GROUP BY 1, 2
"""


def action_period_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Per action, at the end of each 10-second period with rows, the 3 largest amounts so far."""
    rows = _typed_actions(spark, folder).where(F.col("amount").isNotNull())
    out = running_top_n_per_period(rows, "action", "ts_ms", "amount", 10_000, 3)
    return out.select("action", "period_start_ms", "rank", "amount")


ACTION_PERIOD_TOP_N_SQL = f"""
WITH r AS (SELECT {_ACTION} AS a, ts_ms, amount, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS p
           FROM user_actions WHERE action IS NOT NULL AND amount IS NOT NULL),
ps AS (SELECT DISTINCT a, p FROM r),
j AS (SELECT ps.a, ps.p, r.amount, row_number() OVER (PARTITION BY ps.a, ps.p ORDER BY r.amount DESC) AS rk
      FROM ps JOIN r ON r.a = ps.a AND r.ts_ms < ps.p + 10000)
SELECT a AS action, p AS period_start_ms, CAST(rk AS INTEGER) AS rank, amount FROM j WHERE rk <= 3
"""
