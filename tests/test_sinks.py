"""Rerun-safe writers: partition replacement, emptied partitions and the outbox."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pulseboard.sources.sinks import append_new, write_partitions


def _rows(spark, path):
    return sorted((r["day"], r["v"]) for r in spark.read.parquet(path).collect())


def test_write_partitions_replaces_and_empties_exactly_the_range(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    first = spark.createDataFrame([(d1, 1), (d2, 2), (d3, 3)], "day date, v int")
    write_partitions(first, path, "day")
    second = spark.createDataFrame([(d1, 10)], "day date, v int")
    write_partitions(second, path, "day", replace=[d1, d2])
    assert _rows(spark, path) == [(d1, 10), (d3, 3)]
    write_partitions(second, path, "day", replace=[d1, d2])
    assert _rows(spark, path) == [(d1, 10), (d3, 3)]


def test_outbox_skips_known_ids(spark):
    path = os.path.join(tempfile.mkdtemp(), "outbox")
    a = spark.createDataFrame([("x", "first"), ("y", "second")], "message_id string, text string")
    append_new(a, path, "message_id")
    b = spark.createDataFrame([("y", "second again"), ("z", "third")], "message_id string, text string")
    append_new(b, path, "message_id")
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [("x", "first"), ("y", "second"), ("z", "third")]
