"""Running aggregates per key that stay parallel when one key holds most rows.

A plain ``sum().over(Window.partitionBy(key).orderBy(order))`` sends every row of a
key to one task.  When one user, domain or customer holds a third of a 100 TB table
that task never finishes.  These helpers compute the same values as a two-level
prefix scan:

1. Rows are cut into *chunks* along the order (``seq div size`` or a time range).
   A window over ``(key, chunk)`` gives the running value inside the chunk; no
   window partition is larger than one chunk.
2. A grouped aggregate gives one summary row per ``(key, chunk)``.  A window over
   those summaries, partitioned by key and ordered by chunk, gives the *carry*: the
   aggregate of all earlier chunks.  A hot key has one summary row per chunk, so
   this window stays small.
3. The carry is joined back on ``(key, chunk)`` and combined with the local value.
   The big side is already hash-partitioned by ``(key, chunk)`` from step 1, so only
   the small carry side moves (or is broadcast by adaptive execution when its
   measured size allows).

Only associative measures are supported: sums, counts, maxima and minima (also of
structs, which gives arg-max and first-row lookups), and "last n values".
:func:`chained_scan` runs a second scan over values derived from a first one (a
restart flag, a session start) without reading the input again.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk sizes: about four million arrival offsets, or one minute of event
# time.  Both bound the rows one window task sees for any single key.
DEFAULT_SEQ_CHUNK = 1 << 22
DEFAULT_TIME_CHUNK_MS = 60_000

# Session settings that override the chunk sizes (smaller chunks spread a hot key
# over more tasks; larger chunks mean fewer summary rows).
SEQ_CHUNK_CONF = "sluiceway.scan.seqChunkSize"
TIME_CHUNK_CONF = "sluiceway.scan.timeChunkMs"

_CHUNK = "__scan_chunk"
_RN = "__scan_rn"


def seq_chunk_size(spark) -> int:
    """Chunk size along arrival offsets, from the session or the default."""
    return int(spark.conf.get(SEQ_CHUNK_CONF, str(DEFAULT_SEQ_CHUNK)))


def time_chunk_ms(spark) -> int:
    """Chunk width along event time in milliseconds, from the session or the default."""
    return int(spark.conf.get(TIME_CHUNK_CONF, str(DEFAULT_TIME_CHUNK_MS)))


@dataclass(frozen=True)
class Measure:
    """One running measure: ``kind`` is sum, count, max, min or last_n."""

    kind: str
    expr: Column | None = None
    n: int = 0


def running_sum(expr: Column) -> Measure:
    return Measure("sum", expr)


def running_count(expr: Column | None = None) -> Measure:
    return Measure("count", expr)


def running_max(expr: Column) -> Measure:
    return Measure("max", expr)


def running_min(expr: Column) -> Measure:
    return Measure("min", expr)


def last_values(expr: Column, n: int) -> Measure:
    """The values of the last ``n`` rows up to and including the row, oldest first (nulls kept)."""
    return Measure("last_n", expr, n)


def chunk_of(col: Column | str, size: int) -> Column:
    """Chunk number of an integer order column: floor(col / size)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(size)).cast("bigint")


def _agg(m: Measure) -> Column:
    if m.kind == "sum":
        return F.sum(m.expr)
    if m.kind == "count":
        return F.count(m.expr) if m.expr is not None else F.count(F.lit(1))
    if m.kind == "max":
        return F.max(m.expr)
    if m.kind == "min":
        return F.min(m.expr)
    raise ValueError(m.kind)


def _carry_agg(m: Measure, col: str) -> Column:
    if m.kind in ("sum", "count"):
        return F.sum(col)
    if m.kind == "max":
        return F.max(col)
    if m.kind == "min":
        return F.min(col)
    raise ValueError(m.kind)


def _combine(m: Measure, carry: Column, local: Column) -> Column:
    if m.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if m.kind == "sum":
        return (F.when(carry.isNull() & local.isNull(), F.lit(None))
                .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))))
    if m.kind == "max":
        return F.greatest(carry, local)
    if m.kind == "min":
        return F.least(carry, local)
    if m.kind == "last_n":
        both = F.concat(F.coalesce(carry, F.slice(local, 1, 0)), local)
        last = F.slice(both, F.greatest(F.size(both) - m.n + 1, F.lit(1)), m.n)
        return F.transform(last, lambda cell: cell["v"])
    raise ValueError(m.kind)


def _window(part: list[str], order: list[Column], frame: str, include_current: bool):
    w = Window.partitionBy(*part).orderBy(*order)
    if frame == "rows":
        return w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    if include_current:
        return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return w.rangeBetween(Window.unboundedPreceding, -1)


def _stage(base: DataFrame, keys: list[str], order: list[Column], measures: dict[str, Measure],
           frame: str, include_current: bool) -> DataFrame:
    """One scan over ``base`` (which already holds the chunk column).

    Returns ``base`` plus one column per measure.
    """
    part = keys + [_CHUNK]
    w = _window(part, order, frame, include_current)
    plain = {k: m for k, m in measures.items() if m.kind != "last_n"}
    lastn = {k: m for k, m in measures.items() if m.kind == "last_n"}
    if lastn and not include_current:
        raise ValueError("last_n measures always include the current row")

    local_cols = [_agg(m).over(w).alias(f"__scan_local_{k}") for k, m in plain.items()]
    if lastn:
        local_cols.append(F.row_number().over(Window.partitionBy(*part).orderBy(*order)).alias(_RN))
        for k, m in lastn.items():
            # Values are wrapped in a struct so that nulls are kept as elements
            # (collect_list skips null values, which would shorten the list).
            wl = Window.partitionBy(*part).orderBy(*order).rowsBetween(-(m.n - 1), 0)
            local_cols.append(F.collect_list(F.struct(m.expr.alias("v"))).over(wl).alias(f"__scan_local_{k}"))
    local = base.select("*", *local_cols)

    summaries = []
    if plain:
        summaries.append(base.groupBy(*part).agg(
            *[_agg(m).alias(f"__scan_total_{k}") for k, m in plain.items()]))
    if lastn:
        # The chunk's last n values are the windowed list of its last row; the
        # windowed rows are already partitioned by (key, chunk), so this
        # aggregate needs no shuffle.
        summaries.append(local.groupBy(*part).agg(
            *[F.max_by(f"__scan_local_{k}", _RN).alias(f"__scan_total_{k}") for k in lastn]))
    summary = summaries[0] if len(summaries) == 1 else summaries[0].join(summaries[1], on=part)

    wc = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [_carry_agg(m, f"__scan_total_{k}").over(wc).alias(f"__scan_carry_{k}")
                  for k, m in plain.items()]
    for k, m in lastn.items():
        # n earlier non-empty chunks always hold at least n values.
        wn = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(-m.n, -1)
        prev = F.flatten(F.collect_list(f"__scan_total_{k}").over(wn))
        carry_cols.append(F.slice(prev, F.greatest(F.size(prev) - m.n + 1, F.lit(1)), m.n)
                          .alias(f"__scan_carry_{k}"))
    carry = summary.select(*part, *carry_cols)

    joined = local.join(carry, on=part, how="left")
    combined = [_combine(m, F.col(f"__scan_carry_{k}"), F.col(f"__scan_local_{k}")).alias(k)
                for k, m in measures.items()]
    return joined.select(*base.columns, *combined)


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                chunk: Column, measures: dict[str, Measure], *,
                frame: str = "rows", include_current: bool = True) -> DataFrame:
    """Add one column per measure holding its running value per key.

    ``keys`` must be non-null columns.  ``chunk`` must be non-decreasing along
    ``order`` within a key.  ``frame`` is ``rows`` (each row sees the rows before
    it, ties in arbitrary order) or ``range`` (rows with an equal order value see
    each other; ``order`` must then be one numeric column when
    ``include_current`` is false).  With ``include_current=False`` the current row
    (``rows``) or all rows with an equal order value (``range``) are left out.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    base = df.select("*", chunk.alias(_CHUNK))
    return _stage(base, list(keys), order_cols, measures, frame, include_current).drop(_CHUNK)


def chained_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
                 first: dict[str, Measure], derive: Callable[[DataFrame], DataFrame],
                 second: dict[str, Measure], *, first_include_current: bool = False) -> DataFrame:
    """Two running scans where the second runs over columns derived from the first.

    ``first`` measures (row frame, by default excluding the current row) are
    added, ``derive`` adds columns from them (such as a restart marker), and
    ``second`` measures (row frame, inclusive) run over the derived columns.  The
    second scan reads the first one's output, which is already partitioned by
    (key, chunk), so the input itself is read only by the first scan.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    base = df.select("*", chunk.alias(_CHUNK))
    stage1 = derive(_stage(base, keys, order_cols, first, "rows", first_include_current))
    return _stage(stage1, keys, order_cols, second, "rows", True).drop(_CHUNK)
