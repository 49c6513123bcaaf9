"""The chunked prefix scan equals a plain running computation for any chunk size."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluiceway.operators.scan import chunk_of, last_values, prefix_scan, running_count, running_max, running_sum

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 60),
              st.one_of(st.none(), st.integers(-5, 20))),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunk=st.integers(1, 25))
def test_prefix_scan_matches_brute_force(spark, rows, chunk):
    # Sequence numbers are unique per row, so the order is total.
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, t long, v long")
    out = prefix_scan(df, ["key"], ["seq"], chunk_of("seq", chunk), {
        "n": running_count(), "s": running_sum(F.col("v")), "m": running_max(F.col("v")),
        "last": last_values(F.col("v").cast("string"), 3)})
    got = {r["seq"]: (r["n"], r["s"], r["m"], list(r["last"])) for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["seq", "key", "t", "v"])
    for key, grp in pdf.groupby("key"):
        seen = []
        for _, row in grp.sort_values("seq").iterrows():
            seen.append(None if pd.isna(row["v"]) else int(row["v"]))
            values = [x for x in seen if x is not None]
            want = (len(seen), sum(values) if values else None, max(values) if values else None,
                    [None if x is None else str(x) for x in seen[-3:]])
            assert got[int(row["seq"])] == want
