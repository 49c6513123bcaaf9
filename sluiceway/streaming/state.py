"""Per-row running values on streams, kept in keyed state.

The batch jobs compute running values with the chunked prefix scan.  On a stream
the same values come from keyed state: each micro-batch hands a key's new rows
to a pandas function, which sorts them by the order column, folds them onto the
stored totals and emits one row per input row.  Results equal the batch form as
long as micro-batches arrive in order (each batch's rows come after the
previous batch's in the order column), as offsets of a log do.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluiceway.session import keep_state_on_disk, ship_package
from sluiceway.streaming.runner import run_available


def running_totals_stream(stream: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per key, after every row: the number of rows and the sum of non-null values so far.

    Output: ``order``, ``key``, events, amount (0.0 before any value).  The state
    is one (count, sum) pair per key.  Only the three columns used are shuffled and
    handed to Python, and most keys have few rows in a batch, so a key is folded with
    plain arrays: each pandas operation costs more than its rows do.
    """
    ship_package(stream.sparkSession)
    keep_state_on_disk(stream.sparkSession)
    out_schema = f"{order} long, {key} string, events long, amount double"

    def fold(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [(rows[order].astype("int64").to_numpy(), rows[value].to_numpy()) for rows in batches]
        orders, values = (np.concatenate(column) for column in zip(*parts))
        by = np.argsort(orders, kind="stable")
        events, amount = state.get if state.exists else (0, 0.0)
        counts = np.arange(events + 1, events + len(by) + 1)
        sums = amount + np.cumsum(np.where(np.isnan(values), 0.0, values)[by])
        state.update((int(counts[-1]), float(sums[-1])))
        yield pd.DataFrame({order: orders[by], key: keys[0], "events": counts, "amount": sums})

    return stream.select(key, order, value).groupBy(key).applyInPandasWithState(
        fold, out_schema, "events long, amount double", "append", GroupStateTimeout.NoTimeout)


def append_running_totals(stream: DataFrame, key: str, order: str, value: str, out: str, checkpoint: str) -> None:
    """Append the running totals of ``stream`` to the table ``out``; a restart goes on from ``checkpoint``."""
    totals = running_totals_stream(stream, key, order, value)
    run_available(totals.writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint))


def differing_totals(emitted: DataFrame, rows: DataFrame, key: str, value: str) -> DataFrame:
    """Keys whose last emitted totals are not those of all their ``rows``, or that only one side has."""
    last = emitted.groupBy(key).agg(F.max("events").alias("events"), F.max_by("amount", "events").alias("amount"), F.count("*").alias("emitted"))
    whole = rows.groupBy(key).agg(F.count("*").alias("__events"), F.coalesce(F.sum(value), F.lit(0.0)).alias("__amount"))
    # Sums may be added up in another order.
    near = F.abs(F.col("amount") - F.col("__amount")) <= 1e-9 * F.greatest(F.lit(1.0), F.abs("__amount"))
    same = (F.col("events") == F.col("__events")) & (F.col("emitted") == F.col("__events")) & near
    return last.join(whole, key, "full").where(~F.coalesce(same, F.lit(False))).select(key)
