"""Point-in-box lookup through a grid, so points are matched without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.joins import bounded_broadcast


def box_cells(boxes: DataFrame, cell: float, box_id: str = "region_id",
              payload: tuple[str, ...] = ("province", "city")) -> DataFrame:
    """One row per grid cell with the boxes overlapping it, ordered by ``box_id``."""
    lon_cells = F.sequence(F.floor(F.col("lon_min") / cell).cast("bigint"),
                           (F.ceil(F.col("lon_max") / cell) - 1).cast("bigint"))
    lat_cells = F.sequence(F.floor(F.col("lat_min") / cell).cast("bigint"),
                           (F.ceil(F.col("lat_max") / cell) - 1).cast("bigint"))
    box = F.struct(F.col(box_id).alias("id"), "lon_min", "lon_max", "lat_min", "lat_max",
                   *[F.col(p).alias(p) for p in payload])
    exploded = (boxes.where(F.col("lon_max") > F.col("lon_min")).where(F.col("lat_max") > F.col("lat_min"))
                .select(box.alias("box"), F.explode(lon_cells).alias("__ci"), lat_cells.alias("__lat")))
    exploded = exploded.select("box", "__ci", F.explode("__lat").alias("__cj"))
    return exploded.groupBy("__ci", "__cj").agg(F.sort_array(F.collect_list("box")).alias("__boxes"))


def locate(points: DataFrame, lon: str, lat: str, boxes: DataFrame, cell: float = 0.5,
           payload: tuple[str, ...] = ("province", "city"), box_id: str = "region_id") -> DataFrame:
    """Add the payload of the box with ``lon_min <= lon < lon_max`` and ``lat_min <= lat < lat_max``.

    When several boxes contain a point the smallest ``box_id`` wins; a point in no
    box, or with a null coordinate, gets nulls.  The per-cell box lists are small
    (their size is bounded by the box table, which is checked before it is
    broadcast), so every point is resolved where it lies.
    """
    cells = bounded_broadcast(box_cells(boxes, cell, box_id, payload))
    keyed = (points.withColumn("__ci", F.floor(F.col(lon) / cell).cast("bigint"))
             .withColumn("__cj", F.floor(F.col(lat) / cell).cast("bigint")))
    joined = keyed.join(cells, on=["__ci", "__cj"], how="left")
    hit = F.try_element_at(F.filter(F.coalesce(F.col("__boxes"), F.array()), lambda b: (
        (b["lon_min"] <= F.col(lon)) & (F.col(lon) < b["lon_max"])
        & (b["lat_min"] <= F.col(lat)) & (F.col(lat) < b["lat_max"]))), F.lit(1))
    out = joined.withColumn("__hit", hit)
    for p in payload:
        out = out.withColumn(p, F.col(f"__hit.{p}"))
    return out.drop("__ci", "__cj", "__boxes", "__hit")
