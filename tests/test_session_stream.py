"""Sessions of a stream against a plain loop over its rows, however the rows arrive."""

from __future__ import annotations

import random

import pytest

from sluiceway.streaming.sessions import read_sessions, watermarked_sessions

SCHEMA = "seq bigint, user_id string, ts_ms bigint, amount double"


def plain_sessions(rows, gap=5000):
    """One pass over the rows in the order of seq; copies of a row share its watermark."""
    done, held, high, mark, last = [], [], None, None, None
    for seq, user, ts, amount in sorted(rows, key=lambda r: r[0]):
        if seq != last:
            mark, last = high, seq
        high = ts if high is None else max(high, ts)
        if mark is not None and ts + gap <= mark:
            done.append((user, True, ts, ts + gap, 1, amount))
            continue
        start, end, events, amounts = ts, ts + gap, 1, [amount]
        for s in list(held):
            if s[0] == user and (mark is None or s[2] > mark) and s[1] <= ts + gap and ts <= s[2]:
                held.remove(s)
                start, end, events, amounts = min(start, s[1]), max(end, s[2]), events + s[3], amounts + s[4]
        held.append((user, start, end, events, amounts))
    for user, start, end, events, amounts in held:
        known = [a for a in amounts if a is not None]
        done.append((user, False, start, end, events, sum(known) if known else None))
    return sorted(done, key=str)


def made_up_rows(seed, n=300):
    rng, now, rows = random.Random(seed), 0, []
    for seq in range(n):
        now += rng.choice([0, 500, 2500, 5000, 9000])
        row = (seq, rng.choice("aaab"), now - rng.choice([0, 0, 0, 2500, 5000, 7500, 40_000]), rng.choice([None, 1.0, 2.5]))
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("cuts", [[], [120], [40, 41, 200]])
def test_batches_and_restarts_do_not_matter(spark, tmp_path, cuts):
    rows = made_up_rows(7)
    feed = str(tmp_path / "feed")
    for low, high in zip([0, *cuts], [*cuts, 1 << 40]):
        part = [r for r in rows if low <= r[0] < high]
        random.Random(1).shuffle(part)
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(feed)
        # Each run starts the query anew from its checkpoint.
        watermarked_sessions(spark.readStream.schema(SCHEMA).parquet(feed), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = sorted((tuple(r) for r in read_sessions(spark, str(tmp_path / "out")).collect()), key=str)
    assert got == plain_sessions(rows)
    assert any(late for _, late, *_ in got)


def test_a_failed_attempt_leaves_nothing(spark, tmp_path):
    from sluiceway.streaming.outputs import BatchOutputs
    frame = spark.createDataFrame([(1,)], "v bigint")
    outputs = BatchOutputs(str(tmp_path))
    outputs.write(spark, 0, {"a": frame})
    # An attempt that ended before its marker, and a finished repeat of one that had ended well.
    frame.write.parquet(str(tmp_path / "a" / "batch=1" / "attempt=try-0"))
    outputs.write(spark, 1, {"a": frame})
    outputs.write(spark, 1, {"a": frame})
    assert BatchOutputs(str(tmp_path)).read(spark, "a", "v bigint").count() == 2
