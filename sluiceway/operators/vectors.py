"""Vector analytics: class centroids, nearest centroid, exact k-nearest neighbours.

Nearest neighbours are found in tiles instead of comparing all pairs.  Tiles are boxes
that hold about equally many points each, however unevenly these lie.  Each query first
looks in its own tile.  Its k-th best distance there bounds the search: only tiles that
reach into that distance can hold a nearer point, and the query visits just those.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.session import reliable_checkpoint, ship_package

MAX_CENTROIDS = 10_000
# Points of a tile, and how many points are looked at to lay the tiles out.
TILE_POINTS = 2048
LAYOUT_POINTS = 200_000
# Distances computed at once.
CHUNK = 1 << 21
# Rounding of a squared distance, as a share of the squared lengths of its vectors.
ROUNDING = 1e-12


def class_centroids(df: DataFrame, label: str, features: Sequence[str], digits: int = 2) -> DataFrame:
    """Mean of every feature per label, rounded half up to ``digits``; also the member count."""
    aggs = [F.round(F.avg(f), digits).alias(f) for f in features]
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("members"), *aggs)


def nearest_centroid(query: DataFrame, centroids: DataFrame, label: str, features: Sequence[str],
                     out: str = "predicted") -> DataFrame:
    """Label of the closest centroid by Euclidean distance (the smaller label on ties).

    The centroids are a fitted model with one row per label; they are read once
    (at most :data:`MAX_CENTROIDS`) and applied to the queries as a column
    expression, so the queries are neither shuffled nor joined.
    """
    model = centroids.select(label, *features).orderBy(label).limit(MAX_CENTROIDS + 1).collect()
    if len(model) > MAX_CENTROIDS:
        raise ValueError("too many classes for a nearest-centroid model")
    if not model:
        return query.withColumn(out, F.lit(None).cast("string")).withColumn("distance", F.lit(None).cast("double"))
    candidates = []
    for row in model:
        sq = None
        for f in features:
            term = F.pow(F.col(f) - F.lit(float(row[f])), 2)
            sq = term if sq is None else sq + term
        candidates.append(F.struct(F.sqrt(sq).alias("d"), F.lit(row[label]).alias("l")))
    best = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    return query.withColumn("__best", best).withColumn(out, F.col("__best.l")).withColumn(
        "distance", F.col("__best.d")).drop("__best")


def _lay_out(points: pd.DataFrame, features: Sequence[str], most: float) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Lower and upper corners of the tiles of each group with more than ``most`` of ``points``.

    Tiles are halved at the median of their widest feature, and cover all space.
    """
    tiles = {}
    for name, part in points.groupby("__group"):
        if len(part) <= most:
            continue
        d = len(features)
        found, rest = [], [(part[list(features)].to_numpy(float), np.full(d, -np.inf), np.full(d, np.inf))]
        while rest:
            held, low, high = rest.pop()
            axis = int(np.argmax(np.ptp(held, axis=0)))
            values = held[:, axis]
            if len(held) <= max(most, 1) or values.min() == values.max():
                found.append((low, high))
                continue
            cut = np.median(values)
            if cut == values.min():
                cut = values[values > cut].min()
            below, above = high.copy(), low.copy()
            below[axis] = above[axis] = cut
            rest += [(held[values < cut], low, below), (held[values >= cut], above, high)]
        tiles[name] = np.array([low for low, _ in found]), np.array([high for _, high in found])
    return tiles


def _reached(at: np.ndarray, low: np.ndarray, high: np.ndarray, square: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(row, tile) of the tiles that hold the points ``at``, or that lie within a squared distance of them."""
    rows, tiles = [], []
    step = max(1, CHUNK // len(low))
    for start in range(0, len(at), step):
        part = at[start:start + step, None, :]
        if square is None:
            hit = ((part >= low) & (part < high)).all(axis=2)
        else:
            gap = np.maximum(np.maximum(low - part, part - high), 0.0)
            hit = (gap * gap).sum(axis=2) <= square[start:start + step, None]
        row, tile = np.nonzero(hit)
        rows.append(row + start)
        tiles.append(tile)
    return np.concatenate(rows), np.concatenate(tiles)


def _nearest(queries: np.ndarray, points: np.ndarray, same: tuple[np.ndarray, np.ndarray] | None,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, point) pairs that may be among a query's ``k`` nearest, and the squared distance that bounds each query's search.

    ``same`` holds the ids of queries and points when a point must not answer its own query.
    """
    bound = np.full(len(queries), np.inf)
    if not len(points) or not len(queries):
        return np.empty(0, np.int64), np.empty(0, np.int64), bound
    rounding = ROUNDING * ((queries ** 2).sum(axis=1) + (points ** 2).sum(axis=1).max())
    left, right = [], []
    step = max(1, CHUNK // len(points))
    for start in range(0, len(queries), step):
        part = queries[start:start + step]
        square = np.zeros((len(part), len(points)))
        for f in range(queries.shape[1]):
            square += (part[:, f, None] - points[None, :, f]) ** 2
        if same is not None:
            square[same[0][start:start + step, None] == same[1][None, :]] = np.inf
        if len(points) >= k:
            bound[start:start + step] = np.partition(square, k - 1, axis=1)[:, k - 1] + rounding[start:start + step]
        query, point = np.nonzero((square <= bound[start:start + step, None]) & (square < np.inf))
        left.append(query + start)
        right.append(point)
    return np.concatenate(left), np.concatenate(right), bound


def nearest_neighbours(queries: DataFrame, points: DataFrame, qid: str, pid: str, features: Sequence[str],
                       k: int, groups: Sequence[str] = (), exclude_self: bool = False,
                       distance: Column | None = None, query_extra: Sequence[str] = (),
                       keep: dict[str, Column] | None = None, out_pid: str = "neighbour_id") -> DataFrame:
    """Exact k nearest points per query (smaller point id on equal distance).

    ``queries`` has ``qid``, ``groups`` and ``features``; ``points`` has ``pid``,
    ``groups``, ``features`` and any payload columns, which are returned
    prefixed with ``n_``.  Only points of the same group are candidates; with
    ``exclude_self`` a point never answers the query with the same id.
    ``distance`` may replace the Euclidean distance by another way to compute it,
    over ``q_<column>`` (features and ``query_extra``) and ``p_<column>`` (features
    and payload); it then decides ties.  ``keep`` adds further per-candidate output
    columns.  Returns ``qid``, rank, ``out_pid``, distance, the ``keep`` columns and
    the payload.

    The tiles are laid out by a sample of the points, which only decides how evenly
    the work is spread.
    """
    keep = dict(keep or {})
    spark = points.sparkSession
    ship_package(spark)
    features, groups = list(features), list(groups)
    payload = [c for c in points.columns if c not in {*features, *groups, pid}]
    if exclude_self:
        # Without an id a row can't be told from itself.
        queries, points = queries.dropna(subset=[qid]), points.dropna(subset=[pid])
    # Of several points with the same vector only the smallest ids can make a
    # top-k list (ties go to the smaller id), so a crowd of identical vectors is
    # cut to k (+1 when a query may meet itself) before any pairing.  The filter
    # is pre-limited on the map side, so even a huge duplicate group shrinks early.
    same_vector = Window.partitionBy(*groups, *features).orderBy(F.col(pid))
    points = (points.withColumn("__dup", F.row_number().over(same_vector))
              .where(F.col("__dup") <= k + (1 if exclude_self else 0)).drop("__dup"))

    def grouped(df: DataFrame) -> DataFrame:
        return df.dropna(subset=groups) if groups else df

    group = (F.to_json(F.struct(*groups)) if groups else F.lit("")).alias("__group")
    pts = reliable_checkpoint(grouped(points).select(
        group, F.col(pid).alias("__pid"), *[F.col(c).alias(f"p_{c}") for c in [*features, *payload]]))
    qs = grouped(queries).select(group, F.col(qid).alias("__qid"), *[F.col(c).alias(f"q_{c}") for c in [*features, *query_extra]])
    q_at, p_at = [f"q_{f}" for f in features], [f"p_{f}" for f in features]
    share = min(1.0, LAYOUT_POINTS / max(1, pts.count()))
    looked_at = pts.select("__group", *p_at)
    tiles = spark.sparkContext.broadcast(_lay_out(
        (looked_at if share == 1.0 else looked_at.sample(share, seed=1)).toPandas(), p_at, TILE_POINTS * share))

    def place(df: DataFrame, at: list[str], others: bool = False) -> DataFrame:
        """Each row with its ``__tile``, or once for every other tile within its ``__bound``."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for name, rows in batch.groupby("__group"):
                    if name in tiles.value:
                        row, tile = _reached(rows[at].to_numpy(float), *tiles.value[name], rows["__bound"].to_numpy() if others else None)
                        rows = rows.iloc[row].assign(__to=tile.astype(np.int32))
                    else:
                        rows = rows.assign(__to=np.int32(0))
                    if others:
                        rows = rows[rows["__to"] != rows["__tile"]]
                    yield rows.assign(__tile=rows["__to"]).drop(columns="__to")[columns]

        columns = [*[c for c in df.columns if c != "__tile"], "__tile"]
        kept = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns[:-1])
        return df.mapInPandas(run, f"{kept}, __tile int")

    def search(asking: DataFrame) -> DataFrame:
        """Candidates of each query in one tile; its first row, perhaps without a point, stands for the query."""
        def run(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
            same = (q["__qid"].to_numpy(), p["__pid"].to_numpy()) if exclude_self else None
            query, point, bound = _nearest(q[q_at].to_numpy(float), p[p_at].to_numpy(float), same, k)
            alone = np.setdiff1d(np.arange(len(q)), query)
            query, point = np.append(query, alone), np.append(point, np.full(len(alone), -1))
            found = q.iloc[query].reset_index(drop=True)
            found["__bound"] = bound[query]
            found["__first"] = ~pd.Series(query).duplicated().to_numpy()
            found["__found"] = point >= 0
            # Nullable types keep large ids exact beside the rows without a point.
            held = p[p_columns].reset_index(drop=True).convert_dtypes(convert_floating=False)
            return pd.concat([found, held.reindex(point).reset_index(drop=True)], axis=1)[names]

        p_columns = [c for c in pts.columns if c != "__group"]
        fields = {**{c: qs.schema[c].dataType.simpleString() for c in qs.columns}, "__tile": "int", "__bound": "double",
                  "__first": "boolean", "__found": "boolean", **{c: pts.schema[c].dataType.simpleString() for c in p_columns}}
        names = list(fields)
        return (asking.groupBy("__group", "__tile").cogroup(placed.groupBy("__group", "__tile"))
                .applyInPandas(run, ", ".join(f"`{c}` {t}" for c, t in fields.items())))

    placed = place(pts, p_at)
    own = reliable_checkpoint(search(place(qs, q_at)))
    asking = place(own.where("__first").select(*qs.columns, "__tile", "__bound"), q_at, others=True)
    cand = own.unionByName(search(asking.drop("__bound"))).where("__found")
    if distance is None:
        distance = F.sqrt(sum((F.pow(F.col(q) - F.col(p), 2) for q, p in zip(q_at[1:], p_at[1:])),
                              F.pow(F.col(q_at[0]) - F.col(p_at[0]), 2)))
    cand = cand.withColumn("distance", distance)
    for name, expr in keep.items():
        cand = cand.withColumn(name, expr)
    best = Window.partitionBy("__qid").orderBy(F.col("distance").asc(), F.col("__pid").asc())
    return (cand.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("__qid").alias(qid), F.col("rank").cast("int").alias("rank"), F.col("__pid").alias(out_pid), "distance",
                    *keep, *[F.col(f"p_{c}").alias(f"n_{c}") for c in payload]))
