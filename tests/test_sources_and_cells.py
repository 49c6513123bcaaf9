"""Readers, generators and wide-column writes on small made-up inputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from sluiceway.sources.generate import generate_access_log, sequence_source
from sluiceway.sources.json import json_scan, json_scan_map, json_split_corrupt


def _write(lines):
    path = os.path.join(tempfile.mkdtemp(prefix="run-json-"), "in.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_json_readers(spark):
    # Made-up parcels of a shop; the last line is deliberately truncated.
    path = _write(['{"parcel":"p1","grams":250,"stops":[{"depot":"north","hour":7}]}', '{"parcel":"p2","grams":90}', '{"parcel":"p3",'])
    parsed, corrupt = json_split_corrupt(spark, path, "parcel string, grams long, stops array<struct<depot string, hour long>>")
    assert {r["parcel"]: r["stops"] and r["stops"][0]["hour"] for r in parsed.collect()} == {"p1": 7, "p2": None}
    assert corrupt.count() == 1
    assert {"parcel", "grams", "stops"} <= set(json_scan(spark, path).columns)
    flags = json_scan_map(spark, _write(['{"parcel":"p4","flags":{"fragile":true,"cold":false}}']), "parcel string, flags map<string,boolean>")
    assert flags.first()["flags"] == {"fragile": True, "cold": False}


def test_generators_are_deterministic_and_parallel(spark):
    assert sequence_source(spark, 3, 7).count() == 5
    a = generate_access_log(spark, 1000, ["x.test", "y.test"], seed=1, partitions=4)
    b = generate_access_log(spark, 1000, ["x.test", "y.test"], seed=1, partitions=2)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("traffic"), F.max("traffic"), F.countDistinct("domain")).first()
    assert 1000.0 <= stats[0] and stats[1] < 1001.0 and stats[2] == 2


def test_seeded_sum_and_co_flat_map(spark):
    from sluiceway.operators.aggregates import co_flat_map, seeded_sum
    df = spark.createDataFrame([(1, "p0"), (1, "p0"), (2, "p1"), (2, "p1")], "n int, part string")
    assert seeded_sum(df, "n", 100, "part").first()["total"] == 306
    assert seeded_sum(df, "n", 100).first()["total"] == 106
    parts = spark.createDataFrame([("a b",)], "p_name string")
    docs = spark.createDataFrame([("x,y,z",)], "text string")
    merged = co_flat_map(parts, docs, lambda d: F.split("p_name", " "), lambda d: F.split("text", ","))
    assert sorted(r["item"] for r in merged.collect()) == ["a", "b", "x", "y", "z"]
